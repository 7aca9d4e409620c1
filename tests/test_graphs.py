"""Test the iterative reports and the similarity join against pure-Python reference implementations."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise, permutations
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricetrail.analytics import stores
from pricetrail.operators.graphs import connected_components, page_rank
from pricetrail.operators.similarity import find_similar_pairs
from pricetrail.queries import reports
from pricetrail.sources.tables import read_table
from tests.support import assert_same_rows, collect_rows


def get_rows_with_ids(tables_dir) -> list[dict]:
    rows = pq.read_table(f"{tables_dir}/warehouse_prices.parquet").to_pylist()
    return [
        row
        for row in rows
        if row["game_id"] is not None and row["store_id"] is not None
    ]


def grouped_means(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: fmean(values) for key, values in groups.items()}


def reference_price_levels(tables_dir, iterations: int) -> list[tuple]:
    priced_rows = [
        row for row in get_rows_with_ids(tables_dir) if (row["sale_price"] or 0) > 0
    ]
    mean_log_prices = grouped_means(
        ((row["game_id"], row["store_id"]), math.log(row["sale_price"]))
        for row in priced_rows
    )
    store_effects = defaultdict(float)
    for _ in range(iterations):
        game_effects = grouped_means(
            (game, value - store_effects[store])
            for (game, store), value in mean_log_prices.items()
        )
        store_effects = grouped_means(
            (store, value - game_effects[game])
            for (game, store), value in mean_log_prices.items()
        )
    game_counts = Counter(store for _, store in mean_log_prices)
    return [
        (store, game_counts[store], math.exp(effect - fmean(store_effects.values())))
        for store, effect in store_effects.items()
    ]


def reference_page_rank(nodes: set, weights: Counter, iterations: int) -> list[tuple]:
    outgoing, incoming = Counter(), Counter()
    for (source, target), weight in weights.items():
        outgoing[source] += weight
        incoming[target] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = {
            b: sum(
                scores[a]
                * (weights[a, b] / outgoing[a] if outgoing[a] else 1 / len(nodes))
                for a in nodes
            )
            for b in nodes
        }
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [(node, incoming[node], scores[node]) for node in nodes]


def test_store_price_levels(spark, tables):
    assert_same_rows(
        collect_rows(reports.store_price_levels(spark, tables)),
        reference_price_levels(tables, 10),
    )


def test_store_price_levels_with_too_many_stores_to_broadcast(spark, odd_tables):
    levels_df = stores.store_price_levels(
        read_table(spark, odd_tables, "warehouse_prices"), passes=3, few_stores=0
    )
    assert_same_rows(collect_rows(levels_df), reference_price_levels(odd_tables, 3))


def test_store_sale_leadership(spark, tables):
    rows = get_rows_with_ids(tables)
    sales = {
        (row["game_id"], row["store_id"], row["snapshot_date"].toordinal())
        for row in rows
        if row["is_on_sale"]
    }
    sale_starts_by_game = defaultdict(list)
    for game, store, day in sales:
        if not any((game, store, day - lag) in sales for lag in (1, 2, 3)):
            sale_starts_by_game[game].append((store, day))
    weights = Counter(
        (a, b)
        for sale_starts in sale_starts_by_game.values()
        for (a, day_a), (b, day_b) in permutations(sale_starts, 2)
        if a != b and 1 <= day_a - day_b <= 3
    )
    expected = reference_page_rank({row["store_id"] for row in rows}, weights, 20)
    assert_same_rows(
        collect_rows(reports.store_sale_leadership(spark, tables)), expected
    )


@pytest.mark.parametrize(
    "weights", [{("a", "b"): 3, ("a", "c"): 1, ("b", "a"): 2, ("d", "c"): 5}, {}]
)
def test_page_rank_with_dangling_and_isolated_nodes(spark, weights):
    nodes = spark.createDataFrame(pa.table({"node": list("abcde")}))
    edges = [(*endpoints, weight) for endpoints, weight in weights.items()]
    edges = spark.createDataFrame(edges, "source string, target string, weight long")
    ranks_df = page_rank(nodes, edges, 3)
    assert ranks_df.dtypes == [
        ("node", "string"),
        ("incoming", "bigint"),
        ("score", "double"),
    ]
    assert_same_rows(
        collect_rows(ranks_df), reference_page_rank(set("abcde"), Counter(weights), 3)
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(300), 300))) + [
        (999, leaf) for leaf in range(300, 600)
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ] + [(5000, 5000)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)

    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges, strict=True)), names=["a", "b"])
    )
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert_same_rows(collect_rows(connected_components(edges_df)), expected)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 3), Fraction(1)])
def test_find_similar_pairs_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(0)
    token_sets = [set(), set()]
    for size in [1, 2, 3, 4, 5, 6, 10, 20, 75, 85, 95, 105, 130] * 2:
        base_tokens = rng.sample(range(400), size)
        for _ in range(6):
            extra_tokens = rng.sample(range(5000), rng.randint(0, size // 8 + 1))
            token_sets.append(
                set(base_tokens[rng.randint(0, size // 6) :] + extra_tokens)
            )
    tokens_by_name = {
        f"set {number:03d}": tokens for number, tokens in enumerate(token_sets)
    }
    expected = [
        (name_a, name_b, len(a & b) / len(a | b))
        for (name_a, a), (name_b, b) in combinations(tokens_by_name.items(), 2)
        if a and Fraction(len(a & b), len(a | b)) >= threshold
    ]
    tokens_df = spark.createDataFrame(
        pa.table(
            {
                "name": list(tokens_by_name),
                "tokens": [list(map(str, s)) for s in token_sets],
            }
        )
    )
    assert expected
    assert_same_rows(collect_rows(find_similar_pairs(tokens_df, threshold)), expected)
