"""Lenient conversions: malformed input and overflow become null, regardless of the session's ANSI mode and time zone.

Spark's casts accept values that are invalid in the feed (control characters as padding, non-ASCII digits,
"2024-4-2"), so each conversion validates its input against a regex and casts only the values that match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, floor, lit, substring_index, when
from pyspark.sql.types import DataType, DecimalType

from pricetrail.schemas import DATE, BOOLEAN, INT, PRICE, TEXT

SECONDS_PER_DAY = 86_400

# 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
_FIRST_EPOCH = -62_135_596_800
_LAST_EPOCH = 253_402_300_799

_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)"


def _matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the whole string matches the pattern, ignoring surrounding ASCII whitespace."""
    return text.rlike(rf"^\s*+(?:{pattern})\s*+\z")


def to_flag(text: Column) -> Column:
    """Parse a case-insensitive boolean: 1, t, true, y and yes are true; 0, f, false, n and no are false."""
    return when(_matches_pattern(text, "(?i)1|t|true|y|yes"), True).when(
        _matches_pattern(text, "(?i)0|f|false|n|no"), False
    )


def to_decimal(text: Column, data_type: DecimalType = PRICE) -> Column:
    """Parse a number with an optional sign, decimal point and exponent, rounding half away from zero."""
    parsed = text.try_cast(data_type)
    # A decimal cast would expand every zero of "1e-999999999", so check the magnitude first for extreme exponents.
    magnitude = F.abs(text.try_cast("double"))
    scientific = when(magnitude < 1e-39, lit(0).cast(data_type)).when(
        magnitude < 1e38, parsed
    )
    return when(_matches_pattern(text, _NUMBER), parsed).when(
        _matches_pattern(text, _NUMBER + r"[eE][+-]?\d++"), scientific
    )


def to_integer(text: Column) -> Column:
    """Parse a number with no exponent and truncate it to an integer: "85.7" becomes 85 and ".5" becomes 0."""
    integer_part = substring_index(text, ".", 1).try_cast("int")
    return when(_matches_pattern(text, r"[+-]?\d++\.?\d*+"), integer_part).when(
        _matches_pattern(text, r"[+-]?\.\d++"), 0
    )


def to_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format, with no surrounding whitespace."""
    return when(text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date. Return null outside years 1 to 9999, which catches epoch milliseconds."""
    utc_date = date_from_unix_date(floor(seconds / SECONDS_PER_DAY).try_cast("int"))
    return when(seconds.between(_FIRST_EPOCH, _LAST_EPOCH), utc_date)


def cast_from_string(text: Column, data_type: DataType) -> Column:
    """Cast a string column to any of the types used in the history schema."""
    if data_type == TEXT:
        return text
    if isinstance(data_type, DecimalType):
        return to_decimal(text, data_type)
    return {BOOLEAN: to_flag, INT: to_integer, DATE: to_date}[data_type](text)
