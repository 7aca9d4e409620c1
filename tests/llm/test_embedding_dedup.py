import math

import numpy as np
import pytest

from pricetrail.llm import embedding_dedup, queries
from pricetrail.llm.embedding_dedup import JoinLayout, embedding_groups
from tests.llm.corpus import make_df, reference_connected_components, read_sample_rows
from tests.support import assert_same_rows, collect_rows


def reference_duplicate_groups(rows, threshold=0.9):
    ids, edges = [row[0] for row in rows], []
    valid_vectors = {
        idx: v
        for idx, (_, v) in enumerate(rows)
        if v and None not in v and any(v) and all(map(math.isfinite, v))
    }
    for dim in set(map(len, valid_vectors.values())):
        indices = np.array(
            [idx for idx, vector in valid_vectors.items() if len(vector) == dim]
        )
        matrix = np.array([valid_vectors[idx] for idx in indices])
        norms = np.linalg.norm(matrix, axis=1)
        edges += indices[
            np.argwhere(
                np.triu(matrix @ matrix.T / np.outer(norms, norms) >= threshold, 1)
            )
        ].tolist()
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    return [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, degree, component_id in zip(
            ids, degrees, reference_connected_components(ids, edges), strict=True
        )
    ]


def make_embeddings_df(spark, rows):
    return make_df(spark, "vec_id long, embedding array<double>", rows)


def test_query_matches_brute_force_reference(spark, sample_tables):
    result_df = queries.embedding_duplicates(spark, sample_tables)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert_same_rows(
        collect_rows(result_df),
        reference_duplicate_groups(
            read_sample_rows(sample_tables, "embeddings", "vec_id", "embedding")
        ),
    )


@pytest.mark.parametrize(("length", "threshold"), [(3, 0.995), (6, 0.9), (32, 0.5)])
def test_edges_across_cells_cores_and_tiles_are_counted_once(spark, length, threshold):
    rng = np.random.default_rng(length)
    random_vectors = rng.normal(size=(600, length))
    clustered_vectors = random_vectors[0] + rng.normal(size=(300, length)) * rng.choice(
        [0, 0.01, 0.2, 0.5], (300, 1)
    )
    rows = list(
        zip(
            rng.permutation(900).tolist(),
            np.vstack([random_vectors, clustered_vectors]).tolist(),
            strict=True,
        )
    )
    groups_df = embedding_groups(
        make_embeddings_df(spark, rows),
        threshold,
        JoinLayout(cell_rows=40, block_rows=30),
    )
    assert_same_rows(
        collect_rows(groups_df), reference_duplicate_groups(rows, threshold)
    )


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_join_tile", None)
    rows = list(
        enumerate((1 + np.random.default_rng(0).normal(size=(2000, 16)) / 100).tolist())
    )
    assert set(
        collect_rows(
            embedding_groups(make_embeddings_df(spark, rows)), "n_links", "component_id"
        )
    ) == {(1999, 0)}


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [2.0, -0.0]),
        (None, [-1.0, 0.0]),
    ]
    rows += [
        (30 + dim * 2 + copy_idx, [1.0 + copy_idx] * dim)
        for dim in range(1, 12)
        for copy_idx in (0, 1)
    ]
    # The cosine similarity of this pair is exactly the threshold.
    rows += [(70, [1.0, 0.0, 0.0, 0.0]), (71, [9.0, -3.0, -3.0, -1.0])]
    expected = reference_duplicate_groups(rows)
    assert (71, 1, 70, False) in expected
    assert_same_rows(
        collect_rows(embedding_groups(make_embeddings_df(spark, rows))), expected
    )


def test_near_threshold_pairs_use_double_precision(spark):
    basis_pairs = np.linalg.qr(np.random.default_rng(0).normal(size=(768, 200)))[
        0
    ].T.reshape(100, 2, 768)
    vectors = []
    for (base, orthogonal), cosine in zip(
        basis_pairs, [0.9 + 1e-10, 0.9 - 1e-10] * 50, strict=True
    ):
        vectors += [
            base.tolist(),
            (cosine * base + math.sqrt(1 - cosine**2) * orthogonal).tolist(),
        ]
    groups_df = embedding_groups(make_embeddings_df(spark, list(enumerate(vectors))))
    assert sorted(collect_rows(groups_df, "vec_id", "n_links")) == list(
        enumerate([1, 1, 0, 0] * 50)
    )


def test_handles_extreme_magnitudes_and_empty_input(spark):
    rows = [(1, [1e300, 2e300]), (2, [1e-300, 2e-300])]
    assert sorted(collect_rows(embedding_groups(make_embeddings_df(spark, rows)))) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]
    assert collect_rows(embedding_groups(make_embeddings_df(spark, []))) == []
