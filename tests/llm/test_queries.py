"""Test corpus queries against their reference SQL, and on Parquet tables that are empty or hold one ID-only row."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricetrail.llm import queries, sql
from pricetrail.queries.catalog import discover_queries
from tests.support import assert_matches_sql, collect_rows

QUERIES = discover_queries(queries)
SQL_STATEMENTS = {
    "benchmark_contamination": sql.CONTAMINATION_SQL,
    "embedding_duplicates": sql.COSINE_GROUPS_SQL,
    "archived_pages": sql.WARC_RECORDS_SQL,
}
CONTENT_COLUMNS = {
    "documents": "text",
    "benchmark": "text",
    "embeddings": "embedding",
    "pages": "html",
}


def with_duplicates_and_nulls(table, content_col):
    """Append exact-duplicate, new-ID, near-duplicate, null-ID and null-content variants of the first 40 rows."""
    id_col, extra_rows = table.column_names[0], []
    for row in table.slice(0, 40).to_pylist():
        near_duplicate = row[content_col][:-2] + row[content_col][:2]
        extra_rows += [
            row,
            row | {id_col: row[id_col] + 10**6},
            row | {id_col: -1 - row[id_col], content_col: near_duplicate},
        ]
        extra_rows += [row | {id_col: None}, row | {content_col: None}]
    return pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)])


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, sample_tables, tmp_path, name):
    connection = duckdb.connect()
    for table_name, content_col in CONTENT_COLUMNS.items():
        arrow_table = with_duplicates_and_nulls(
            pq.read_table(f"{sample_tables}/{table_name}.parquet"), content_col
        )
        pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        connection.register(table_name, arrow_table)
    assert_matches_sql(
        QUERIES[name](spark, str(tmp_path)), connection, SQL_STATEMENTS[name]
    )


@pytest.mark.parametrize("rows", [0, 1])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_and_id_only_tables(
    spark, sample_tables, tmp_path, name, rows
):
    for table_name in (
        "documents",
        "labels",
        "benchmark",
        "embeddings",
        "conversations",
        "pages",
    ):
        schema = pq.read_schema(f"{sample_tables}/{table_name}.parquet")
        pq.write_table(
            pa.Table.from_pylist([{schema.names[0]: 1}] * rows, schema),
            tmp_path / f"{table_name}.parquet",
        )
    assert len(collect_rows(QUERIES[name](spark, str(tmp_path)))) == (
        0 if name == "benchmark_contamination" else rows
    )
