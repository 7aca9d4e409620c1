"""Query plan properties that determine whether the jobs scale to large and skewed data."""

import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    lit,
    reverse,
    spark_partition_id,
    struct,
    when,
)

from pricetrail.analytics.market import rating_price_correlation
from pricetrail.operators.facts import Feeds, build_price_fact
from pricetrail.operators.joins import (
    broadcast_if_small,
    lookup_join,
    with_group_totals,
)
from pricetrail.operators.ranking import top_n_per_group
from pricetrail.operators.similarity import find_similar_pairs
from pricetrail.queries import feeds, landing, loading
from pricetrail.schemas import DAY, TABLES
from pricetrail.sources.day_table import DayTable
from pricetrail.sources.feeds import FeedTables
from pricetrail.sources.storage import Location
from pricetrail.sources.tables import read_feeds
from tests.support import assert_same_rows, get_part_file_mtimes, day, collect_rows

ROW_COUNT = 120_000


@pytest.fixture
def cramped(spark):
    """A session with automatic broadcast joins disabled and AQE size thresholds of a few kilobytes."""
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "32",
        "adaptive.advisoryPartitionSizeInBytes": "16k",
        "adaptive.coalescePartitions.minPartitionSize": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def make_skewed_df(session):
    """Build a DataFrame in which a third of the rows share one hot key."""
    return session.range(0, ROW_COUNT, numPartitions=16).selectExpr(
        "md5(string(id)) AS value", "IF(id % 3 = 0, 'hot', string(id % 5000)) AS key"
    )


def largest_task_share(df) -> float:
    tasks = df.select(
        spark_partition_id().alias("task"), F.hash(*df.columns).alias("row")
    )
    return (
        max(
            count
            for _, count, _ in collect_rows(
                tasks.groupBy("task").agg(F.count("*"), F.max("row"))
            )
        )
        / ROW_COUNT
    )


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_lookup_join_splits_hot_key_unlike_plain_join(cramped):
    skewed_df = make_skewed_df(cramped)
    counts = skewed_df.groupBy("key").count()
    assert largest_task_share(skewed_df.join(counts, "key", "left")) > 0.33
    assert largest_task_share(lookup_join(skewed_df, counts, ["key"])) < 0.1
    assert (
        largest_task_share(lookup_join(skewed_df, counts, ["key"], match_nulls=True))
        < 0.1
    )


def test_price_fact_splits_hot_game_and_store_keys(cramped):
    def make_feed(name, df, **overrides):
        columns = {
            field.name: lit(None).cast(field.dataType) for field in TABLES[name]
        } | overrides
        return df.select(
            *[
                value.alias(column)
                for column, value in (columns | {DAY: lit(day(1))}).items()
            ]
        )

    skewed_df = make_skewed_df(cramped)
    key = col("key")
    ids = cramped.range(-1, 5000).selectExpr("IF(id < 0, 'hot', string(id)) AS key")
    deals = make_feed(
        "raw_deals", skewed_df, dealid=col("value"), gameid=key, storeid=reverse(key)
    )
    games = make_feed("raw_games", ids, info=struct(key.alias("gameid")))
    assert (
        largest_task_share(
            build_price_fact(
                Feeds(deals, games, make_feed("raw_stores", ids, storeid=reverse(key)))
            )
        )
        < 0.1
    )


def test_similarity_join_avoids_skew_from_shared_token_prefix(cramped):
    shared_prefix = "array('a', 'b', 'c', 'd', 'e', 'f', 'g')"
    token_sets = cramped.range(ROW_COUNT).selectExpr(
        "string(id) AS name",
        f"array_append(IF(id % 3 = 0, {shared_prefix}, array()), string(greatest(id, 3))) AS tokens",
    )
    # A third of the sets share the prefix; comparing them all would produce 800 million pairs.
    assert sorted(collect_rows(find_similar_pairs(token_sets, Fraction(4, 5)))) == [
        ("0", "3", 1.0),
        ("1", "2", 1.0),
    ]


def test_append_splits_large_partition_and_writes_small_one_as_single_file(
    cramped, tmp_path
):
    skewed_df = make_skewed_df(cramped).withColumn(
        DAY, when(col("key") == "1", day(1)).otherwise(day(2))
    )
    day_table = DayTable(Location(cramped, str(tmp_path)), skewed_df.schema)
    assert day_table.append(skewed_df) == ROW_COUNT
    assert len(get_part_file_mtimes(tmp_path / f"{DAY}={day(2)}")) >= 8
    assert len(day_table.read([day(1)]).inputFiles()) == 1


def test_lookup_is_broadcast_only_within_session_threshold(spark, cramped):
    lookup = spark.range(1)
    no_broadcast_lookup = cramped.range(1)
    assert broadcast_if_small(lookup, 100) is not lookup
    assert broadcast_if_small(lookup, 2**40) is lookup
    assert broadcast_if_small(no_broadcast_lookup, 100) is no_broadcast_lookup


def test_group_totals_join_matches_window_aggregation(spark):
    df = spark.range(20).selectExpr("id", "nullif(id % 3, 0) AS key")
    window_totals = df.selectExpr("*", "sum(id) OVER (PARTITION BY key)")
    assert_same_rows(
        collect_rows(with_group_totals(df, ["key"], {"total": F.sum("id")})),
        collect_rows(window_totals),
    )


def test_bucketed_top_n_preserves_ranking_for_large_n(spark):
    ranked = top_n_per_group(
        spark.range(5000).selectExpr("id", "id % 2 AS key"), ["key"], [asc("id")], 1200
    )
    assert sorted(collect_rows(ranked, "id", "place")) == [
        (row_id, row_id // 2 + 1) for row_id in range(2400)
    ]


def test_multi_day_price_fact_scans_each_feed_once_without_python_udfs(
    spark, sample_tables, capsys
):
    source = FeedTables(read_feeds(spark, sample_tables))
    plan = get_query_plan(
        build_price_fact(source.read([day(number) for number in range(102, 110)])),
        capsys,
    )
    assert (
        len(re.findall(rf"PushedFilters: \[.*In\({DAY}", plan))
        == plan.count("ReadSchema")
        == 3
    )
    assert "Python" not in plan
    assert "landed_at" not in plan


def test_top_deals_applies_partial_window_limit_before_shuffle(
    spark, sample_tables, capsys
):
    assert "row_number(), 60, Partial" in get_query_plan(
        feeds.top_deals(spark, sample_tables), capsys
    )


def test_pending_snapshots_prunes_body_column(spark, sample_tables, capsys):
    assert "body" not in get_query_plan(
        landing.pending_snapshots(spark, sample_tables), capsys
    )


def test_anti_join_reads_only_warehouse_key_columns(spark, sample_tables, capsys):
    plan = get_query_plan(loading.new_rows_anti_join(spark, sample_tables), capsys)
    assert f"ReadSchema: struct<deal_id:string,{DAY}:date>" in plan


def test_constant_measure_has_null_correlation_regardless_of_partitioning(cramped):
    prices = cramped.range(5000).selectExpr(
        "string(id) AS game_id",
        "true AS is_on_sale",
        "CAST(10 + id % 7 * 10 AS decimal(12, 2)) AS original_price",
        "CAST(9 + id % 7 * 9 AS decimal(12, 2)) AS sale_price",
        "int(1 + id % 100) AS metacritic_score",
        "int(100 - id % 100) AS rating",
    )
    correlations = {
        row[:2]: row[3] for row in collect_rows(rating_price_correlation(prices))
    }
    assert {value for pair, value in correlations.items() if "discount" in pair} == {
        None
    }
    assert correlations["critic", "rating"] == pytest.approx(-1)
