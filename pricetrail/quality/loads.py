"""Pre-load and post-load checks between the CSV master and the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    every,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from pricetrail.functions.conversions import to_date
from pricetrail.operators import keys
from pricetrail.operators.days import filter_by_matching_days
from pricetrail.operators.joins import lookup_join
from pricetrail.operators.master import select_master_keys, cast_master
from pricetrail.operators.ranking import find_duplicate_keys
from pricetrail.schemas import COLUMNS, DAY, KEY, PRICE_TOTAL


def preview_load_counts(master: DataFrame, prices: DataFrame) -> DataFrame:
    """Count each file's rows by expected load status: null key, already loaded, blocked by an earlier file, or new."""
    master_keys = select_master_keys(master)
    key_counts_per_file = master_keys.groupBy(*KEY, "file_path").count()
    key_stats = keys.compute_key_stats(
        master_keys, filter_by_matching_days(prices, master_keys)
    ).withColumnRenamed("file_path", "first_file")
    load_status = (
        when(~keys.has_key(), "bad_key")
        .when(col("stored"), "loaded")
        .when(col("file_path") != col("first_file"), "blocked")
        .otherwise("new")
    )

    def count_rows_with_status(status: str) -> Column:
        return F.sum(when(col("kind") == status, col("count")).otherwise(0)).alias(
            f"{status}_rows"
        )

    return (
        lookup_join(key_counts_per_file, key_stats, KEY)
        .withColumn("kind", load_status)
        .groupBy("file_path")
        .agg(
            F.sum("count").alias("row_count"),
            *map(count_rows_with_status, ["bad_key", "loaded", "blocked", "new"]),
            count_if(col("kind") == "new").alias("new_keys"),
        )
        .withColumn("existing_keys", prices.agg(count("*")).scalar())
    )


def find_primary_key_violations(master: DataFrame) -> DataFrame:
    """Find null and duplicate keys in the master. A ``version_count`` of 1 means the rows are identical."""
    keyed_df = master.select(
        "file_path",
        "deal_id",
        to_date(col(DAY)).alias(DAY),
        struct(*COLUMNS).alias("cells"),
    )
    return (
        keys.find_key_violations(keyed_df, find_duplicate_keys(keyed_df, KEY))
        .groupBy(*KEY, "violation")
        .agg(
            count("*").alias("row_count"),
            count_distinct("file_path").alias("file_count"),
            count_distinct("cells").alias("version_count"),
        )
    )


def reconcile(master: DataFrame, prices: DataFrame) -> DataFrame:
    """Count matching, differing, master-only and warehouse-only keys per day."""
    typed_df = keys.conform_to_warehouse(cast_master(master, keep=())).filter(
        keys.has_key()
    )
    change_kind = col("change_kind")
    per_key = (
        keys.compare_with_stored(typed_df, filter_by_matching_days(prices, typed_df))
        .groupBy(*KEY)
        .agg(
            every(change_kind == "unchanged").alias("matching"),
            every(change_kind != "inserted").alias("shared"),
        )
    )
    stored_df = prices.select(DAY, lit(True).alias("stored"))
    is_matching = col("matching")
    is_shared = col("shared")
    return (
        per_key.unionByName(stored_df, allowMissingColumns=True)
        .groupBy(DAY)
        .agg(
            count_if(is_matching).alias("matching_keys"),
            count_if(is_shared & ~is_matching).alias("differing_keys"),
            count_if(~is_shared).alias("master_only_keys"),
            (count("stored") - count_if(is_shared)).alias("warehouse_only_keys"),
        )
    )


def compute_daily_totals(df: DataFrame) -> DataFrame:
    """Compute daily control totals for the history or warehouse to reveal missing, partial or duplicated loads."""
    return df.groupBy(DAY).agg(
        count("*").alias("row_count"),
        count_distinct("deal_id").alias("deal_count"),
        F.sum("sale_price").cast(PRICE_TOTAL).alias("sale_price_total"),
    )


def find_calendar_gaps(
    raw_deals: DataFrame, master: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return each calendar day's lake, master and warehouse row counts, and the furthest pipeline stage reached.

    ``gap_days`` is the number of consecutive missing days in the gap that contains the day.
    """
    tables = {
        "raw_count": raw_deals,
        "master_count": select_master_keys(master),
        "warehouse_count": prices,
    }
    raw_days, master_days, warehouse_days = (
        df.select(DAY, lit(name).alias("table")) for name, df in tables.items()
    )
    counts = (
        raw_days.union(master_days)
        .union(warehouse_days)
        .filter(col(DAY).isNotNull())
        .groupBy(DAY)
        .agg(*[count_if(col("table") == name).alias(name) for name in tables])
    )
    # The array has one entry per day, so its size is bounded by the date range.
    timeline = counts.agg(sort_array(collect_list(struct(DAY, *tables))).alias("days"))
    days_df = timeline.select("days", posexplode("days").alias("index", "day")).select(
        "day.*",
        (datediff(get("days", col("index") + 1)[DAY], f"day.{DAY}") - 1).alias(
            "gap_after"
        ),
    )
    calendar_df = days_df.withColumn(
        "offset", explode(sequence(lit(0), zeroifnull("gap_after")))
    )
    is_missing = col("offset") > 0
    stage = (
        when(is_missing, "missing")
        .when(col("warehouse_count") > 0, "loaded")
        .when(col("master_count") > 0, "transformed")
        .otherwise("landed")
    )
    return calendar_df.select(
        date_add(DAY, "offset").alias(DAY),
        *[when(is_missing, 0).otherwise(col(name)).alias(name) for name in tables],
        stage.alias("stage"),
        when(is_missing, col("gap_after")).otherwise(0).alias("gap_days"),
    )
