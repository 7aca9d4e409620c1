"""Validate, split, decode and encode the service's JSON payloads, which are arrays of records."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from pricetrail.schemas import FEED_COLUMNS, FEED_JSON

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A token that no payload contains. It tags values this module adds to a payload and never appears in the output.
_SENTINEL = uuid4().hex

_STRING_CONTENT = r'(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+'
# Group 2 captures the next number with a fraction or an exponent; group 1 captures everything before it.
_UP_TO_FRACTION = (
    rf'\G((?:(?>[^"\d-]+)|"{_STRING_CONTENT}"|-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]*+)'
)
# A cheap pre-check for such numbers. It rules out most payloads and has no false negatives.
_MAYBE_FRACTION = r"[:,\[]\s*+-?\d++[.eE]"


def _wrap_with_sentinel(body: Column, sentinel_json: str) -> Column:
    """Wrap the body in a JSON array, followed by a sentinel element.

    Spark stops parsing after the first JSON value, so it accepts ``[{}] junk`` as well-formed. The sentinel
    is parsed as the second element only if the body is exactly one value.
    """
    return concat(lit("["), body, lit(f",{sentinel_json}]"))


def is_json(body: Column) -> Column:
    """Check whether the body is exactly one well-formed JSON value."""
    values = from_json(
        _wrap_with_sentinel(body, f'"{_SENTINEL}"'),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return get(values, 1).eqNullSafe(_SENTINEL)


def record_count(body: Column) -> Column:
    """Count the records in a well-formed JSON array of objects. Return null for any other input."""

    def count_if_valid(parsed: Column) -> Column:
        records = get(parsed, 0)
        is_well_formed = get(get(parsed, 1), 0)["mark"] == _SENTINEL
        return when(is_well_formed & forall(records, isnotnull), size(records))

    parsed = from_json(
        _wrap_with_sentinel(body, f'[{{"mark":"{_SENTINEL}"}}]'),
        "array<array<struct<mark:string>>>",
        _STRICT_JSON_OPTIONS,
    )
    # Bind the result to a lambda variable so the body is parsed once, no matter how often it is referenced.
    return transform(array(parsed), count_if_valid)[0]


def is_record_array(body: Column) -> Column:
    """Check whether the body is a well-formed, possibly empty, JSON array of objects."""
    return record_count(body).isNotNull()


def _quote_fractions(body: Column, prefix: str = "") -> Column:
    """Quote non-integer numbers so the parser does not normalize 2.50 to 2.5."""
    quoted = regexp_replace(body, _UP_TO_FRACTION, f'$1"{prefix}$2"')
    return when(body.rlike(_MAYBE_FRACTION), quoted).otherwise(body)


def split_records(body: Column) -> Column:
    """Split a JSON array into single-line JSON strings, preserving every field and digit."""
    elements = from_json(_quote_fractions(body, _SENTINEL), "array<string>")
    return transform(
        elements, lambda element: regexp_replace(element, f'"{_SENTINEL}([^"]*)"', "$1")
    )


def decode_records(body: Column, entity: str) -> Column:
    """Parse a JSON array into structs with the feed's schema.

    Missing fields are null, unknown fields are ignored and numbers in string fields are read as strings. An
    epoch that is not a JSON integer becomes null without affecting the record's other fields.
    """
    records = from_json(_quote_fractions(body), ArrayType(FEED_JSON[entity]))
    return records.cast(ArrayType(FEED_COLUMNS[entity]))


def decode_record(record: Column, entity: str) -> Column:
    """Parse one JSON object using the same rules as :func:`decode_records`."""
    return from_json(_quote_fractions(record), FEED_JSON[entity]).cast(
        FEED_COLUMNS[entity]
    )


def encode_record(record: Column, entity: str) -> Column:
    """Serialize a feed struct to JSON with the service's field names, leaving non-ASCII text unescaped."""
    return to_json(record.cast(FEED_JSON[entity]), {"ignoreNullFields": "false"})


def feed_record(entity: str) -> Column:
    """Pack the current row's feed columns into a struct."""
    return struct(*FEED_COLUMNS[entity].fieldNames())


def record_id(record: Column, entity: str) -> Column:
    """Extract the deal, game or store ID from a feed struct."""
    if entity == "games":
        return record["info"]["gameid"]
    return record["dealid" if entity == "deals" else "storeid"]


def record_shapes(body: Column) -> Column:
    """Return each record's shape: its top-level field ``names`` and the first character of each value in ``marks``.

    Millions of records share only a few shapes, so these can be counted before :func:`field_types` expands them.
    """

    def extract_shape(fields: Column) -> Column:
        type_tags = transform(map_values(fields), lambda value: substring(value, 1, 1))
        return struct(map_keys(fields).alias("names"), type_tags.alias("marks"))

    # Parsing drops the quotes that distinguish "7" from 7, so prefix every string with "s" first.
    tagged_body = regexp_replace(body, f'"({_STRING_CONTENT})"', '"s$1"')
    return transform(from_json(tagged_body, "array<map<string,string>>"), extract_shape)


def field_types(shape: Column) -> Column:
    """Expand a shape from :func:`record_shapes` into distinct (field_name, json_type) structs."""

    def describe_field(tagged_name: Column, type_tag: Column) -> Column:
        json_type = (
            when(type_tag.isNull(), "null")
            .when(type_tag == "s", "string")
            .when(type_tag == "{", "object")
            .when(type_tag == "[", "array")
            .when(type_tag.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return struct(
            substr(tagged_name, lit(2)).alias("field_name"),
            json_type.alias("json_type"),
        )

    return array_distinct(zip_with(shape["names"], shape["marks"], describe_field))
