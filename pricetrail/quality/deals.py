"""Data quality checks for raw deals: silent conversion failures, unmatched join keys and join fan-out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from pricetrail.operators.facts import DEAL_FIELDS, Feeds, clean_deals
from pricetrail.operators.joins import lookup_join
from pricetrail.operators.ranking import find_duplicate_keys
from pricetrail.schemas import DAY, HISTORY, TEXT

# Maps each raw field that needs type conversion to its output column, sorted by raw field name.
CONVERTED_FIELDS = dict(
    sorted(
        (raw, name)
        for name, raw in DEAL_FIELDS.items()
        if HISTORY[name].dataType != TEXT
    )
)


def _with_typed_columns(raw_deals: DataFrame) -> DataFrame:
    return clean_deals(raw_deals, raw_deals.columns)


def _conversion_failed(raw_field: str) -> Column:
    return expr(f"{raw_field} IS NOT NULL AND {CONVERTED_FIELDS[raw_field]} IS NULL")


def flag_deals(raw_deals: DataFrame) -> DataFrame:
    """Return raw and typed deal columns with ``null_key``, ``repeated_key`` and comma-separated ``failed_fields``."""
    key_columns = ["dealid", DAY]
    flagged_df = lookup_join(
        raw_deals,
        find_duplicate_keys(raw_deals, key_columns).withColumn(
            "repeated_key", lit(True)
        ),
        key_columns,
    )
    return _with_typed_columns(flagged_df).withColumns(
        {
            "null_key": isnull("dealid"),
            "repeated_key": isnotnull("repeated_key"),
            "failed_fields": concat_ws(
                ",",
                *[when(_conversion_failed(field), field) for field in CONVERTED_FIELDS],
            ),
        }
    )


def profile_conversion_failures(raw_deals: DataFrame) -> DataFrame:
    """Count nulls and conversion failures per day and converted field, with the most frequent failing value."""

    def build_conversion_result(field: str) -> Column:
        return struct(
            lit(field).alias("field_name"),
            col(field).isNull().alias("is_null"),
            when(_conversion_failed(field), col(field).cast("string")).alias("failure"),
        )

    results = _with_typed_columns(raw_deals).select(
        DAY, inline(array(*map(build_conversion_result, CONVERTED_FIELDS)))
    )
    count = col("count")
    is_failure = col("failure").isNotNull()
    return (
        results.groupBy(*results.columns)
        .count()
        .groupBy(DAY, "field_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(col("is_null"), count).otherwise(0)).alias("null_count"),
            F.sum(when(is_failure, count).otherwise(0)).alias("failed_count"),
            F.min(when(is_failure, struct(-count, "failure")))["failure"].alias(
                "commonest_failure"
            ),
        )
    )


def compute_join_coverage(feeds: Feeds) -> DataFrame:
    """Count deals with no matching game or store, expected fact rows and unreferenced game records per day.

    Only pre-aggregated counts are joined, so duplicate keys multiply the counts without causing row fan-out.
    """

    def count_by_key(
        df: DataFrame, alias: str, *key_columns: str | Column
    ) -> DataFrame:
        return df.groupBy(DAY, *key_columns).agg(F.count("*").alias(alias))

    deal_count = col("deals")
    game_count = col("games")
    store_count = col("stores")
    with_stores = lookup_join(
        count_by_key(feeds.deals, "deals", "gameid", "storeid"),
        count_by_key(feeds.stores, "stores", "storeid"),
        [DAY, "storeid"],
    )
    game_records = feeds.games.select(DAY, "info.gameid", lit(1).alias("games"))
    per_game = (
        with_stores.unionByName(game_records, allowMissingColumns=True)
        .groupBy(DAY, "gameid")
        .agg(
            F.sum(deal_count).alias("deals"),
            F.count(game_count).alias("games"),
            F.sum(when(store_count.isNull(), deal_count).otherwise(0)).alias(
                "without_store"
            ),
            F.sum(deal_count * coalesce(store_count, lit(1))).alias("store_rows"),
        )
    )
    is_matched = col("gameid").isNotNull() & deal_count.isNotNull() & (game_count > 0)
    per_day = per_game.groupBy(DAY).agg(
        F.sum(deal_count).alias("deal_rows"),
        F.sum(when(is_matched, 0).otherwise(deal_count)).alias("without_game"),
        F.sum("without_store").alias("without_store"),
        F.sum(col("store_rows") * when(is_matched, game_count).otherwise(1)).alias(
            "fact_rows"
        ),
        F.sum(when(is_matched, 0).otherwise(game_count)).alias("unused_game_rows"),
    )
    return per_day.filter(col("deal_rows").isNotNull())
