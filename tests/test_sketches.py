"""Compare sketch estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, count_if

from pricetrail.analytics import sketches
from pricetrail.operators.key_summary import probe_bloom_filter, build_bloom_filter
from pricetrail.queries import loading, reports
from pricetrail.queries.sql import render_statement
from tests.support import connect_duckdb, collect_rows

MONTH_SQL = "date_trunc('month', snapshot_date)::DATE"


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def make_skewed_deals_df(spark, start: int, end: int):
    """Build distinct deals over ten days: a third for one game, 0.11% for another, and the rest with unique games."""
    return spark.range(start, end).selectExpr(
        "string(id) AS deal_id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 900 = 1 THEN 'warm' ELSE string(id) END AS game_id",
        "'s' AS store_id",
        "date_add(DATE'2024-01-01', int(id % 10)) AS snapshot_date",
    )


def test_distinct_counts(spark, tables):
    exact = connect_duckdb(tables).execute(
        f"""SELECT store_id, {MONTH_SQL} AS month, count(*), count(DISTINCT deal_id), count(DISTINCT game_id)
        FROM warehouse_prices GROUP BY GROUPING SETS ((store_id, month), (store_id))"""
    )
    expected = {
        (store, month): (n, approx_count(deals), approx_count(games))
        for store, month, n, deals, games in exact.fetchall()
    }
    assert {
        row[:2]: row[2:]
        for row in collect_rows(reports.approx_distinct_counts(spark, tables))
    } == expected


def test_distinct_counts_when_cardinality_exceeds_sketch_registers(spark):
    estimates = sketches.distinct_counts(make_skewed_deals_df(spark, 0, 300_000))
    assert (
        collect_rows(estimates, "approx_deals", "approx_games")
        == [(approx_count(300_000), approx_count(200_000))] * 2
    )


def test_rolling_game_reach(spark, tables):
    exact = connect_duckdb(tables).execute(
        """WITH used AS (SELECT * FROM warehouse_prices WHERE is_on_sale AND game_id IS NOT NULL)
        SELECT store_id, period_end, count(*), count(DISTINCT game_id)
        FROM (SELECT DISTINCT store_id, snapshot_date AS period_end FROM used) JOIN used USING (store_id)
        WHERE period_end - snapshot_date BETWEEN 0 AND 29 GROUP BY ALL"""
    )
    expected = {
        (store, day): (listings, approx_count(games))
        for store, day, listings, games in exact.fetchall()
    }
    assert {
        row[:2]: row[2:]
        for row in collect_rows(reports.approx_rolling_game_reach(spark, tables))
    } == expected


def test_price_quantiles(spark, tables):
    exact = connect_duckdb(tables).execute(
        f"""SELECT store_id, {MONTH_SQL}, list(sale_price ORDER BY sale_price)
        FROM warehouse_prices WHERE is_on_sale AND sale_price >= 0 GROUP BY ALL"""
    )
    groups = {(store, month): prices for store, month, prices in exact.fetchall()}
    rows = collect_rows(reports.approx_price_quantiles(spark, tables))
    assert {row[:3] for row in rows} == {
        (*group, percentile) for group in groups for percentile in (10, 25, 50, 75, 90)
    }
    for store, month, percentile, count, price in rows:
        prices, tolerance = groups[store, month], 0.01 * count + 1
        assert count == len(prices)
        assert price in prices
        assert (
            bisect_left(prices, price) + 1 - tolerance
            <= count * percentile / 100
            <= bisect_right(prices, price) + tolerance
        )


def test_most_listed_games(spark, tables):
    exact_sql = "SELECT game_id, count(*) FROM warehouse_prices WHERE game_id IS NOT NULL GROUP BY ALL"
    counts = dict(connect_duckdb(tables).execute(exact_sql).fetchall())
    total = sum(counts.values())
    rows = collect_rows(reports.approx_most_listed_games(spark, tables))
    assert {game for game, count in counts.items() if count >= 0.001 * total} <= {
        row[0] for row in rows
    }
    for game, estimate, total_rows in rows:
        assert counts[game] >= 0.0005 * total >= abs(estimate - counts[game])
        assert total_rows == total


def test_most_listed_games_when_cardinality_exceeds_sketch_counters(spark):
    estimates = dict(
        collect_rows(
            sketches.most_listed_games(make_skewed_deals_df(spark, 0, 900_000)),
            "game_id",
            "approx_rows",
        )
    )
    assert estimates == {
        "hot": pytest.approx(300_000, abs=450),
        "warm": pytest.approx(1000, abs=450),
    }


def test_bloom_filter_has_no_false_negatives(spark, tables):
    connection = connect_duckdb(tables)
    loaded = set(
        connection.execute(render_statement("distinct_loaded_keys")).fetchall()
    )
    incoming = {
        row[1:]
        for row in connection.execute(render_statement("normalize_keys")).fetchall()
        if None not in row
    }
    rows = collect_rows(loading.approx_loaded_key_screen(spark, tables))
    assert sorted(row[:2] for row in rows) == sorted(incoming)
    maybe_loaded = {row[:2] for row in rows if row[2]}
    assert maybe_loaded >= incoming & loaded
    assert len(maybe_loaded - loaded) <= max(5, 0.02 * len(incoming - loaded))


def test_bloom_filter_is_small_with_low_false_positive_rate(spark):
    bloom_filter = build_bloom_filter(make_skewed_deals_df(spark, 0, 200_000))
    assert bloom_filter.count() <= 200_000 / 30
    probed_df = probe_bloom_filter(
        make_skewed_deals_df(spark, 100_000, 300_000), bloom_filter
    )
    is_loaded = (col("deal_id").cast("int") < 200_000).alias("is_loaded")
    positive_counts = dict(
        collect_rows(probed_df.groupBy(is_loaded).agg(count_if("maybe_loaded")))
    )
    assert positive_counts[True] == 100_000
    assert positive_counts[False] < 300
