"""Conversions between the all-string master and the typed history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    posexplode_outer,
    size,
    sort_array,
    split,
    transform,
    when,
)

from pricetrail.errors import ColumnMismatchError
from pricetrail.functions import csv_text
from pricetrail.functions.conversions import cast_from_string, to_date
from pricetrail.functions.csv_text import BACKSLASH_ESCAPES, Dialect
from pricetrail.functions.evaluation import built_once
from pricetrail.schemas import COLUMNS, DAY, EXTERNAL_COLUMNS, HISTORY


@built_once
def _cast_column(column: str) -> Column:
    return cast_from_string(col(column), HISTORY[column].dataType).alias(column)


def cast_master(
    master_df: DataFrame, keep: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Select ``keep``, then the master columns cast to the history schema. Invalid cells become null individually."""
    return master_df.select(*keep, *map(_cast_column, COLUMNS))


def select_master_keys(master_df: DataFrame) -> DataFrame:
    """Select ``file_path`` and the key in the warehouse's types. IDs remain strings, so "007" and "7" differ."""
    return master_df.select("file_path", "deal_id", to_date(col(DAY)).alias(DAY))


def stringify(history_df: DataFrame) -> DataFrame:
    """Cast history columns to strings for the master, preserving nulls."""
    return history_df.selectExpr(
        *[f"CAST({name} AS string) AS {name}" for name in COLUMNS]
    )


def require_same_columns(existing_df: DataFrame, new_df: DataFrame) -> None:
    """Raise unless both DataFrames have the same column names and types, in any order."""
    if mismatched_cols := set(existing_df.dtypes) ^ set(new_df.dtypes):
        raise ColumnMismatchError(
            f"columns on one side only: {sorted(mismatched_cols)}"
        )


def append_rows(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union existing and new rows by column name, without deduplication or implicit type widening."""
    require_same_columns(existing_df, new_df)
    return existing_df.unionByName(new_df)


def validate_csv_records(chunks_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Parse CSV records and flag the corrupt ones.

    Each row of ``chunks_df`` holds consecutive records from one file, with the ``file_path``, ``header`` and
    offset (``records_before``). A valid record has 17 string cells, mapped by its file's header, and a null
    ``reason``. A corrupt record has a ``reason`` and its raw text in ``record``. A file with an invalid
    header yields a single row for that header.
    """

    def decode_cells(cells: Column) -> Column:
        return transform(cells, lambda cell: csv_text.cell_value(cell, dialect))

    expected_names = split(lit(",".join(EXTERNAL_COLUMNS)), ",")
    with_header_df = chunks_df.withColumn(
        "names", decode_cells(csv_text.split_cells(col("header"), dialect))
    )
    positions = transform(
        expected_names, lambda name: array_position("names", name).cast("int") - 1
    )
    with_header_df = with_header_df.withColumn(
        "positions", when(sort_array("names") == sort_array(expected_names), positions)
    )

    # With a non-outer explode, the optimizer would infer a filter that splits each body a second time.
    exploded_records = posexplode_outer("records").alias("place", "record")
    records_df = with_header_df.select(
        "file_path", "positions", "records_before", exploded_records
    )
    has_invalid_header = col("positions").isNull()
    cells = col("cells")
    records_df = records_df.withColumn(
        "record_no", col("records_before") + col("place")
    )
    records_df = records_df.filter((col("record_no") == 0) == has_invalid_header)
    records_df = records_df.withColumn(
        "cells", csv_text.split_cells(col("record"), dialect)
    )

    reason = (
        when(has_invalid_header, "wrong_header")
        .when(csv_text.has_unclosed_quote(cells, dialect), "unclosed_quote")
        .when(size(cells) != len(COLUMNS), "wrong_cell_count")
        .when(csv_text.has_stray_quote(cells, dialect), "stray_quote")
    )
    validated_df = records_df.withColumns(
        {"reason": reason, "cells": decode_cells(cells)}
    )
    return validated_df.selectExpr(
        "file_path",
        "record_no",
        "reason",
        "IF(reason IS NOT NULL, record, NULL) AS record",
        *[
            f"IF(reason IS NULL, get(cells, positions[{index}]), NULL) AS {name}"
            for index, name in enumerate(COLUMNS)
        ],
    )


def parse_master_files(
    files_df: DataFrame, dialect: Dialect = BACKSLASH_ESCAPES
) -> DataFrame:
    """Apply :func:`validate_csv_records` to the ``.csv`` files in a DataFrame of (file_path, body) rows."""
    chunks_df = files_df.filter(col("file_path").endswith(".csv")).select(
        "file_path",
        csv_text.first_record(col("body"), dialect).alias("header"),
        lit(0).cast("long").alias("records_before"),
        csv_text.split_records(col("body"), dialect).alias("records"),
    )
    return validate_csv_records(chunks_df, dialect)
