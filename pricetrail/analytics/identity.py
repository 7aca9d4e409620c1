"""Entity resolution: find catalog entries that refer, or may refer, to the same game."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    zeroifnull,
)

from pricetrail.functions.evaluation import optimizer_barrier
from pricetrail.functions.titles import title_form, trigrams
from pricetrail.operators.graphs import connected_components
from pricetrail.operators.joins import lookup_join
from pricetrail.operators.similarity import find_similar_pairs
from pricetrail.sources.workspace import materialize


def game_identity_clusters(prices: DataFrame) -> DataFrame:
    """Cluster games that are transitively connected by a shared deal id or normalized title.

    Each game is linked only to the lowest game id with the same match key, which keeps the edge count
    linear even for very common titles.
    """
    entries = (
        prices.filter(col("game_id").isNotNull())
        .select("game_id", "deal_id", "game_title")
        .distinct()
    )
    # Normalized titles never contain a colon, so they cannot collide with the prefixed deal ids.
    match_keys = array(concat(lit(":"), "deal_id"), title_form(col("game_title")))
    game_keys = entries.select("game_id", explode(match_keys).alias("mark")).filter(
        col("mark") != ""
    )
    game_keys = materialize(game_keys.distinct())

    key_stats = game_keys.groupBy("mark").agg(
        F.min("game_id").alias("least"), count("*").alias("games")
    )
    edges = lookup_join(
        game_keys, key_stats.filter(col("games") > 1), ["mark"], "inner"
    ).select("game_id", "least")
    components = connected_components(edges).toDF("game_id", "root")

    games = game_keys.select("game_id").distinct().join(components, "game_id", "left")
    games = games.select("game_id", coalesce("root", "game_id").alias("cluster_id"))
    non_root_counts = components.groupBy(col("root").alias("cluster_id")).count()
    return lookup_join(games, non_root_counts, ["cluster_id"]).select(
        "game_id", "cluster_id", (zeroifnull("count") + 1).alias("cluster_size")
    )


def similar_game_titles(
    prices: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return all normalized title pairs with trigram similarity >= ``threshold``, such as misspellings and editions."""
    titles = prices.select("game_title").distinct()
    normalized_titles = titles.select(
        optimizer_barrier(title_form(col("game_title"))).alias("name")
    ).distinct()
    trigram_sets = normalized_titles.withColumn("tokens", trigrams(col("name")))
    return find_similar_pairs(trigram_sets, threshold).toDF(
        "form_a", "form_b", "similarity"
    )
