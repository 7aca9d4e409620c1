"""Readers for Parquet tables with explicit schemas. Each table is a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pricetrail.operators.facts import Feeds
from pricetrail.schemas import ENTITIES, TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from :data:`pricetrail.schemas.TABLES`."""
    return spark.read.schema(TABLES[name]).parquet(f"{tables_dir}/{name}.parquet")


def read_table_repartitioned(
    spark: SparkSession, tables_dir: str, name: str
) -> DataFrame:
    """Like :func:`read_table`, but repartition across all cores if the table has fewer files than cores.

    Intended for compute-heavy work such as parsing whole files, where a single row group can take minutes.
    """
    df = read_table(spark, tables_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    # Count the files in the JVM to avoid fetching their names one by one.
    if len(df._jdf.inputFiles()) >= parallelism:
        return df
    return df.repartition(parallelism, df.metadataColumn("_metadata")["row_index"])


def read_feeds(spark: SparkSession, tables_dir: str) -> Feeds:
    """Read the three raw feed tables."""
    return Feeds(
        *(read_table(spark, tables_dir, f"raw_{entity}") for entity in ENTITIES)
    )


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, batch_bytes: int | None = 256 << 30
) -> DataFrame:
    """Read a table as a file stream, oldest files first. ``batch_bytes`` limits the size of each micro-batch."""
    reader = spark.readStream.schema(TABLES[name])
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source rejects a path to a single file, but accepts a glob that matches only that path.
    # Raise maxFileAge because the default skips files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{tables_dir}/{name}.{{parquet}}"
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
