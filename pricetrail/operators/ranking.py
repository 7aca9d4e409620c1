"""Per-group ranking, indexing and percentiles that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from pricetrail.functions.ordering import least_row
from pricetrail.operators.joins import lookup_join

# Number of hash buckets per group, which caps how many tasks can process one group.
GROUP_BUCKETS = 1024


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``place``.

    For small ``n``, Spark's window group limit keeps only each task's top rows before the shuffle. Above
    that optimization's threshold, rows are pre-filtered within hash buckets of each group instead.
    """

    def take_top_n(
        candidates_df: DataFrame, *partition_cols: str | Column
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return candidates_df.withColumn("place", row_number).filter(col("place") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        bucketed_df = df.withColumn(
            "_bucket", pmod(xxhash64(*df.columns), lit(GROUP_BUCKETS))
        )
        df = take_top_n(bucketed_df, *group_cols, "_bucket").drop("_bucket", "place")
    return take_top_n(df, *group_cols)


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return keys that appear in more than one row. Only the key columns are read."""
    return df.groupBy(*key_cols).count().filter("count > 1").drop("count")


def first_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key's first row by ``order_cols`` (ascending, nulls last), with its row count in ``copies``."""
    first_rows_df = df.groupBy(*key_cols).agg(
        least_row(order_cols).alias("row"), count("*").alias("copies")
    )
    return first_rows_df.selectExpr(
        *key_cols, *[f"row.{name}" for name in order_cols], "copies"
    )


def index_distinct_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Assign a contiguous 0-based ``position`` to each group's values, which must already be distinct.

    Values are numbered within hash buckets and offset by the cumulative size of the preceding buckets. The
    order is arbitrary but deterministic.
    """
    bucket_cols = [*group_cols, "_bucket"]
    df = df.withColumn("_bucket", pmod(xxhash64(value_col), lit(GROUP_BUCKETS)))
    running_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_bucket")
    )
    bucket_starts_df = (
        df.groupBy(*bucket_cols)
        .count()
        .select(*bucket_cols, (running_count - col("count")).alias("_start"))
    )
    numbered_df = df.withColumn(
        "_offset",
        F.row_number().over(Window.partitionBy(*bucket_cols).orderBy(value_col)) - 1,
    )
    return lookup_join(
        numbered_df, bucket_starts_df, bucket_cols, match_nulls=True
    ).select(*group_cols, value_col, (col("_start") + col("_offset")).alias("position"))


def exact_percentile(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percent: int,
    output_col: str,
) -> DataFrame:
    """Compute each group's nearest-rank percentile: rank ceiling(n * percent / 100) of its n non-null values.

    Rows are first counted per distinct value, so only a histogram is shuffled and sorted. This suits
    discrete values, such as prices in cents or times in milliseconds.
    """
    histogram_df = (
        df.filter(col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    window = Window.partitionBy(*group_cols)
    reaches_percentile = (
        F.sum("count").over(window.orderBy(value_col)) * 100
        >= F.sum("count").over(window) * percent
    )
    return (
        histogram_df.withColumn("_reached", reaches_percentile)
        .filter("_reached")
        .groupBy(*group_cols)
        .agg(F.min(value_col).alias(output_col))
    )
