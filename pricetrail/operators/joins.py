"""Skew-tolerant joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, struct, xxhash64

_JOIN_KEY = "_join_key"


def broadcast_if_small(lookup_df: DataFrame, size_bytes: int | None) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is within the session's auto-broadcast threshold.

    Without the hint, Spark only learns the size of a filtered table after shuffling both sides of the join.
    """
    threshold = (
        lookup_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return broadcast(lookup_df) if (size_bytes or 0) <= threshold else lookup_df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup_df``, which has few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small, and otherwise splits skewed
    partitions of ``df`` across tasks. Splitting only applies when both sides come directly from the join's
    own shuffle and no downstream step depends on that shuffle. A plain join does not qualify when adjacent to
    an aggregation on the same keys, which is how lookups are usually built. Joining on a derived column does.

    With ``match_nulls``, the join is null-safe.
    """
    if match_nulls:
        derived_key = struct(*key_cols)
        join_cols = [_JOIN_KEY]
        lookup_df = lookup_df.withColumn(_JOIN_KEY, derived_key).drop(*key_cols)
    else:
        derived_key = xxhash64(*key_cols)
        join_cols = [_JOIN_KEY, *key_cols]
        lookup_df = lookup_df.withColumn(_JOIN_KEY, derived_key)
    return (
        df.withColumn(_JOIN_KEY, derived_key)
        .join(lookup_df, join_cols, how)
        .drop(_JOIN_KEY)
    )


def with_group_totals(
    df: DataFrame, group_cols: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to each row, treating a null key as its own group.

    Uses an aggregate and a join because a window would process each group in a single task.
    """
    totals_df = df.groupBy(*group_cols).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return lookup_join(df, totals_df, group_cols, match_nulls=True)
