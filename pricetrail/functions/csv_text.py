"""Parse master CSV text into records and cells.

Spark's CSV reader maps cells by position using one header for all files, and silently repairs unclosed quotes.
Archives need per-file headers and per-record validation, so they are parsed with regexes instead.
None of the quantifiers backtrack, which keeps matching linear in the length of the text.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    element_at,
    exists,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    when,
)


@dataclass(frozen=True)
class Dialect:
    """The rules a CSV file uses to escape quotes inside quoted cells."""

    # Spark CSV reader and writer options for this dialect.
    options: dict[str, str]
    # Regexes: a quoted cell up to its closing quote, and an escape sequence with the escaped character in group 1.
    open_quote: str
    escape: str
    # If true, "" is an empty string rather than null, and text after a closing quote is malformed rather than data.
    exact: bool

    @property
    def cell(self) -> str:
        """Regex for one cell. An unclosed quote consumes the rest of the text."""
        return rf"(?:{self.open_quote})?+(?>[^,\n]*)"

    @property
    def record(self) -> str:
        """Regex for one record, compatible with both Java and Python."""
        return rf"(?s)(?=[^\n]){self.cell}(?:,{self.cell})*+"


# Quotes are doubled, as in RFC 4180. An empty cell is null and "" is an empty string, as in PostgreSQL's COPY.
DOUBLED_QUOTES = Dialect(
    {"escape": '"', "charToEscapeQuoteEscaping": '"'},
    '"(?>[^"]*)(?:""(?>[^"]*))*+',
    '"(")',
    exact=True,
)
# Spark's default dialect, used by older master files.
BACKSLASH_ESCAPES = Dialect(
    {"escape": "\\"}, r'"(?>[^"\\]*)(?:\\.?(?>[^"\\]*))*+', r'\\(["\\])', exact=False
)


def first_record(csv_text: Column, dialect: Dialect) -> Column:
    """Return the raw header, or an empty string if the file has no records."""
    return regexp_extract(csv_text, dialect.record, 0)


def split_records(csv_text: Column, dialect: Dialect) -> Column:
    """Split CSV text into raw records, including the header and skipping empty lines."""
    return regexp_extract_all(csv_text, lit(dialect.record), 0)


def split_cells(record: Column, dialect: Dialect) -> Column:
    """Split a record into raw cells, preserving their quotes."""
    return regexp_extract_all(
        concat(lit(","), record), lit(f"(?s),({dialect.cell})"), 1
    )


def has_unclosed_quote(cells: Column, dialect: Dialect) -> Column:
    """Check whether a record's last cell has an unclosed quote."""
    return element_at(cells, -1).rlike(rf"(?s)^{dialect.open_quote}\z")


def _is_quoted(cell: Column, dialect: Dialect) -> Column:
    return cell.startswith('"') & cell.rlike(rf'(?s)^{dialect.open_quote}"\z')


def has_stray_quote(cells: Column, dialect: Dialect) -> Column:
    """Check for text after a closing quote in an ``exact`` dialect, which can indicate a dialect mismatch."""
    return lit(dialect.exact) & exists(
        cells, lambda cell: cell.startswith('"') & ~_is_quoted(cell, dialect)
    )


def cell_value(cell: Column, dialect: Dialect) -> Column:
    """Unquote and unescape a cell, returning null if it is empty."""
    unescaped = regexp_replace(
        substr(cell, lit(2), length(cell) - 2), dialect.escape, "$1"
    )
    is_null = cell.isin("") if dialect.exact else cell.isin("", '""')
    return (
        when(is_null, None).when(_is_quoted(cell, dialect), unescaped).otherwise(cell)
    )
