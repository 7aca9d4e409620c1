"""SparkSession setup. The tuning settings affect performance only, not job results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from pricetrail.sources.object_store import object_store_settings

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide hot keys from AQE skew join handling.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Listing a few months of partitions on the driver is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
    # Capturing the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, applying :data:`SETTINGS`, the environment's object store config, then ``overrides``."""
    settings = SETTINGS | object_store_settings() | dict(overrides or {})
    return SparkSession.builder.appName("pricetrail").config(map=settings).getOrCreate()
