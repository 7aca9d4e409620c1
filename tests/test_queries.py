"""Tests that each query matches its reference SQL and runs on empty tables."""

import pytest

from pricetrail.queries.catalog import get_all_queries
from pricetrail.queries.sql import render_statement, list_statement_names
from tests.support import assert_matches_sql, connect_duckdb, collect_rows

QUERIES = get_all_queries()
EMPTY_INPUT_ROW_COUNTS = {"high_water_mark": 1, "rating_price_correlation": 6}


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in list_statement_names()]
)
def test_query_matches_reference_sql(spark, tables, name):
    assert_matches_sql(
        QUERIES[name](spark, tables), connect_duckdb(tables), render_statement(name)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_tables, name):
    assert len(
        collect_rows(QUERIES[name](spark, empty_tables))
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
