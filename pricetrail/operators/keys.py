"""The warehouse's primary key, (deal_id, snapshot_date): who breaks it and which row gets it.

Inputs are typed master rows with the ``file_path`` that they came from.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit, struct, when

from pricetrail.operators.joins import lookup_join
from pricetrail.operators.ranking import first_row_per_key
from pricetrail.schemas import COLUMNS, DAY, KEY

VALUE_COLUMNS = [name for name in COLUMNS if name not in KEY]


def has_key() -> Column:
    """Return true where both key columns are non-null."""
    return col("deal_id").isNotNull() & col(DAY).isNotNull()


def conform_to_warehouse(df: DataFrame) -> DataFrame:
    """Cast ``deal_score`` in history rows to the warehouse's integer type, rounding half away from zero."""
    return df.withColumn("deal_score", F.round("deal_score").cast("int"))


def compute_key_stats(df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """For each key in either input, return its first ``file_path``, ``copies`` in ``df`` and a ``stored`` flag."""
    all_keys_df = df.select(*KEY, "file_path").unionByName(
        stored_df.select(*KEY), allowMissingColumns=True
    )
    return all_keys_df.groupBy(*KEY).agg(
        F.min("file_path").alias("file_path"),
        count("file_path").alias("copies"),
        bool_or(isnull("file_path")).alias("stored"),
    )


def keep_first_file_rows(df: DataFrame) -> DataFrame:
    """Keep all of each key's rows from the first file that contains it, dropping those from later files."""
    first_files_df = df.groupBy(*KEY).agg(F.min("file_path").alias("file_path"))
    return lookup_join(df, first_files_df, [*KEY, "file_path"], "left_semi").select(
        df.columns
    )


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep the first row per non-null key, ordered by ``file_path`` and then by the value columns."""
    return first_row_per_key(
        df.filter(has_key()), KEY, ["file_path", *VALUE_COLUMNS]
    ).select("file_path", *COLUMNS)


def filter_new_rows(df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return rows whose key is not yet stored. Only the key columns of ``stored_df`` are read."""
    return df.join(stored_df.select(*KEY), KEY, "left_anti").select(df.columns)


def find_key_violations(df: DataFrame, duplicate_keys_df: DataFrame) -> DataFrame:
    """Return rows whose key is null or in ``duplicate_keys_df``, labelled with the ``violation`` type."""
    flagged_df = lookup_join(
        df, duplicate_keys_df.withColumn("violation", lit("repeated")), KEY
    )
    violation = when(has_key(), col("violation")).otherwise("null_key")
    return flagged_df.select(*df.columns, violation.alias("violation")).filter(
        col("violation").isNotNull()
    )


def exclude_keys(df: DataFrame, excluded_keys_df: DataFrame) -> DataFrame:
    """Drop rows whose key is null or in ``excluded_keys_df``."""
    return lookup_join(df.filter(has_key()), excluded_keys_df, KEY, "left_anti").select(
        df.columns
    )


def compare_with_stored(df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Add ``change_kind`` (inserted, updated or unchanged) and the stored row's ``previous_sale_price``."""
    joined_df = lookup_join(
        df, stored_df.select(*KEY, struct(*VALUE_COLUMNS).alias("stored")), KEY
    )
    change_kind = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored") == struct(*VALUE_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    return joined_df.select(
        *df.columns,
        change_kind.alias("change_kind"),
        col("stored.sale_price").alias("previous_sale_price")
    )
