"""Helpers for sets of snapshot dates. Dates have low cardinality, so these sets are safe to collect and broadcast."""

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    date_from_unix_date,
    expr,
    get,
    lit,
    posexplode,
    sort_array,
    unix_date,
    when,
)

from pricetrail.schemas import DAY

# High-water mark used when the history has no snapshot dates.
DEFAULT_HIGH_WATER_MARK = date(1900, 1, 1)


def _date_literals(days: Collection[date]) -> str:
    return ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(set(days)))


def distinct_days(df: DataFrame) -> list[date]:
    """Return the distinct snapshot dates in ascending order."""
    return sorted(df.agg(collect_set(DAY)).first()[0])


def collect_day_numbers(condition: Column) -> Column:
    """Aggregate the dates of matching rows into a set of epoch days, for :func:`day_numbers_to_dates`.

    A Spark Observation returns dates in Java's legacy calendar, which shifts some of them. Integers are unaffected.
    """
    return collect_set(when(condition, unix_date(DAY)))


def day_numbers_to_dates(epoch_days: Collection[int]) -> list[date]:
    """Convert the result of :func:`collect_day_numbers` to a sorted list of dates."""
    return [date(1970, 1, 1) + timedelta(epoch_day) for epoch_day in sorted(epoch_days)]


def count_rows_per_day(df: DataFrame) -> dict[date, int]:
    """Return the row count for each snapshot date."""
    return dict(df.groupBy(DAY).count().collect())


def create_days_df(spark: SparkSession, days: Collection[date]) -> DataFrame:
    """Create a DataFrame with one row per distinct date."""
    return spark.sql(
        f"SELECT explode(CAST(array({_date_literals(days)}) AS array<date>)) AS {DAY}"
    )


def is_in_days(days: Collection[date]) -> Column:
    """Return a predicate matching the given snapshot dates. Supports predicate pushdown."""
    return expr(f"{DAY} IN ({_date_literals(days)})" if days else "false")


def filter_by_days(df: DataFrame, days: Collection[date]) -> DataFrame:
    """Return the rows whose snapshot date is in ``days``."""
    return df.filter(is_in_days(days))


def exclude_days(df: DataFrame, days: Collection[date]) -> DataFrame:
    """Return the complement of :func:`filter_by_days`, including rows with a null date."""
    return (
        df.filter(f"{DAY} IS NULL OR {DAY} NOT IN ({_date_literals(days)})")
        if days
        else df
    )


def filter_by_matching_days(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows whose snapshot date also appears in ``other``."""
    return filter_by_days(df, distinct_days(other))


def high_water_mark(history: DataFrame) -> DataFrame:
    """Return a single row with the history's latest snapshot date, or 1900-01-01 if there is none."""
    return history.agg(
        coalesce(F.max(DAY), expr(_date_literals([DEFAULT_HIGH_WATER_MARK]))).alias(
            "high_water_mark"
        )
    )


def last_n_days_filter(df: DataFrame, num_days: int) -> Column:
    """Return a predicate for the ``num_days`` calendar days ending on the latest date in ``df``. Supports pushdown."""
    latest_epoch_day = df.agg(unix_date(F.max(DAY))).first()[0] or 0
    return col(DAY) > date_from_unix_date(lit(latest_epoch_day - num_days))


def build_snapshot_calendar(df: DataFrame) -> DataFrame:
    """Return one row per snapshot date with ``days_left`` (0 for the latest), ``previous_date`` and ``next_date``."""
    days = df.agg(sort_array(collect_set(DAY), asc=False).alias("days"))
    return days.select("days", posexplode("days").alias("days_left", DAY)).select(
        DAY,
        "days_left",
        get("days", col("days_left") + 1).alias("previous_date"),
        get("days", col("days_left") - 1).alias("next_date"),
    )


def with_calendar(df: DataFrame) -> DataFrame:
    """Add the calendar columns that :func:`build_snapshot_calendar` derives from ``df``."""
    return df.join(broadcast(build_snapshot_calendar(df)), DAY)


def with_streak_id(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Add a ``streak`` id for each run of consecutive snapshot dates within a partition (gaps and islands).

    ``df`` must come from :func:`with_calendar` and have at most one row per partition key and date.
    """
    row_number = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(DAY))
    return df.withColumn("streak", col("days_left") + row_number)


def preceding_days_window(partition_cols: Sequence[str], num_days: int) -> WindowSpec:
    """Return a window over the preceding ``num_days`` calendar days, excluding the current day."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(unix_date(DAY))
        .rangeBetween(-num_days, -1)
    )
