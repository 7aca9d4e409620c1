"""Helpers for building small inputs and for comparing results."""

import math
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pricetrail.schemas import TABLES

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def day(day_of_year: int) -> date:
    """Return the date in 2024 for a 1-based day of the year."""
    return date(2023, 12, 31) + timedelta(day_of_year)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling omitted columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name])), TABLES[name]
    )


def make_price_row(
    deal_id: str, day_of_year: int, sale_price: str | None = "1.00", **overrides
) -> dict:
    """Build a warehouse row with ``is_on_sale`` defaulting to true, then apply ``overrides``."""
    price = sale_price and Decimal(sale_price)
    return {
        "deal_id": deal_id,
        "snapshot_date": day(day_of_year),
        "sale_price": price,
        "is_on_sale": True,
    } | overrides


def get_part_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Map each part file under a folder to its modification time, to check that a job did not rewrite it."""
    return {str(path): path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def connect_duckdb(tables_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view on each table in ``tables_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'"
        )
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples via Arrow, which, unlike ``collect``, handles any date."""
    result = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in result.columns), strict=True))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, counting duplicates and comparing floats with a tolerance."""

    def rounded_repr(row: tuple) -> str:
        return repr(
            [
                round(value, 6) + 0.0 if isinstance(value, float) else value
                for value in row
            ]
        )

    def values_match(a, b) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) if both_floats else a == b
        )

    def sort_key(row: tuple) -> tuple:
        return repr(
            [value for value in row if not isinstance(value, float)]
        ), rounded_repr(row)

    surplus = sorted((Counter(actual) - Counter(expected)).elements(), key=sort_key)
    missing = sorted((Counter(expected) - Counter(actual)).elements(), key=sort_key)
    mismatches = [
        (a, b)
        for a, b in zip(surplus, missing, strict=False)
        if not all(map(values_match, a, b))
    ]
    assert len(surplus) == len(
        missing
    ), f"surplus: {surplus[:3]}, missing: {missing[:3]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ (actual, expected): {mismatches[:3]}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    sql_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    assert dict(df.dtypes) == {
        name: _DUCKDB_TYPES.get(dtype, dtype.lower()) for name, dtype, *_ in sql_schema
    }
    columns = ", ".join(f'"{name}"' for name in df.columns)
    assert_same_rows(
        collect_rows(df),
        connection.execute(f"SELECT {columns} FROM ({sql})").fetchall(),
    )
