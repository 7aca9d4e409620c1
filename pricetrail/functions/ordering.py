"""Select one row per group with an aggregate, so groups of any size are reduced before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def least_row(columns: Sequence[str]) -> Column:
    """Aggregate a group to its minimum row as a struct, ordering by ``columns`` with nulls last.

    The struct has a field named after each column. Spark sorts nulls first, so an is-null flag precedes each field.
    """
    fields = ", ".join(
        f"isnull(`{name}`) AS `{name}_is_null`, `{name}`" for name in columns
    )
    return expr(f"min(struct({fields}))")


def descending_time_key(time_col: str) -> Column:
    """Build a descending sort key from a date or TIMESTAMP_NTZ column, so the minimum row is the latest."""
    return expr(
        f"TIMESTAMP_NTZ'1970-01-01 00:00:00' - CAST(`{time_col}` AS TIMESTAMP_NTZ)"
    )
