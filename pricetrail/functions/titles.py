"""Normalize game titles for matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)


def title_form(title: Column) -> Column:
    """Lowercase the title and keep only Unicode letters and decimal digits."""
    return regexp_replace(lower(title), r"[^\p{L}\p{Nd}]++", "")


def trigrams(form: Column) -> Column:
    """Return the distinct trigrams (three consecutive code points) of a normalized title."""
    return array_distinct(regexp_extract_all(form, lit("(?s)(?=(...))."), 1))
