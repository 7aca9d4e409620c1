"""Find near-duplicate embeddings with an exact range join on angular distance, which is a metric.

Let r be the maximum angle that the cosine threshold allows:

- Each vector is assigned to the cell of its nearest pivot, its ``home`` cell.
- By the triangle inequality, it can have a neighbour in another cell only if that cell's pivot is at most 2r further
  away than its own, and the boundary between the two cells is within r. The vector is replicated to those cells
  (``visits``), but only to the lower-numbered ones, so each pair is compared exactly once.
- The vectors within r/2 of a pivot are all neighbours of each other. They form the pivot's *core*, a cell whose
  members are counted without pairwise comparison. Only vectors within 3r/2 of the pivot are replicated to it. A large
  cluster of near-duplicates is likely to contain a pivot, which makes its cost linear in its size.
- Cells are joined independently, in *tiles* of two bounded-size blocks, so a skewed cell is split across many tasks.

Pruning effectiveness depends on the data. Uniformly distributed high-dimensional vectors are all close to every
boundary, in which case any exact method compares most pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    expr,
    forall,
    greatest,
    isnan,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from pricetrail.llm.components import merge_labels, with_component_ids
from pricetrail.llm.sampling import bounded_sample
from pricetrail.operators.joins import lookup_join, with_group_totals
from pricetrail.sources.workspace import materialize

# Margin applied to angle bounds, so that rounding errors can only add comparisons.
_ANGLE_TOLERANCE = 1e-6
# Dot products of unit vectors this close to the threshold are recomputed with the full cosine formula.
_COSINE_TOLERANCE = 1e-9
_STRIP_ROWS = 256
_CELL_ASSIGNMENT_TYPE = pa.struct({"home": pa.int32(), "visits": pa.list_(pa.int32())})


@dataclass(frozen=True)
class JoinLayout:
    """Partitioning settings for the join. They do not affect the result.

    Pivots are sampled at one vector per ``cell_rows``, with the sample size clamped to ``[min_pivots, max_pivots]``.
    Each task keeps two blocks of about ``block_rows`` vectors in memory at a time.
    """

    cell_rows: int = 4096
    block_rows: int = 8192
    min_pivots: int = 8
    max_pivots: int = 2048


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(
        vector,
        lambda value: value.isNotNull() & ~isnan(value) & (F.abs(value) < math.inf),
    )
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def _iter_matrices_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and a float64 matrix of the vectors for each distinct dimension.

    Each vector is scaled by a power of two, which is exact and prevents overflow when its components are squared.
    """
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        matrix = (
            vectors.take(rows)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dimension)
        )
        yield rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class _Pivots:
    """Pivots by vector dimension. Pivot p has cell 2p and core 2p + 1; cell 0 is for dimensions without pivots."""

    def __init__(self, sample: pa.Array, threshold: float):
        self._radius = math.acos(threshold)
        self._by_length = {}
        first_id = 1
        for _, matrix in _iter_matrices_by_dimension(sample):
            normalized = _l2_normalize(matrix)
            # Drop near-duplicate pivots: a second pivot in the same cluster would only split its core.
            pivots = normalized[
                ~np.tril(
                    normalized @ normalized.T >= threshold - _COSINE_TOLERANCE, -1
                ).any(axis=1)
            ]
            self._by_length[matrix.shape[1]] = first_id, pivots
            first_id += len(pivots)

    def _place_strip(self, normalized: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        first_id, pivots = self._by_length[normalized.shape[1]]
        cosines = normalized @ pivots.T
        radius = self._radius + _ANGLE_TOLERANCE
        nearest_pivot = cosines.argmax(axis=1)
        angles = np.arccos(cosines.clip(-1, 1))
        min_angle = angles.min(axis=1, keepdims=True)
        pivot_indices = np.arange(len(pivots))
        pivot_distances = (
            np.sqrt((2 - 2 * pivots[nearest_pivot] @ pivots.T).clip(0))
            + _ANGLE_TOLERANCE
        )
        near_boundary = cosines.max(
            axis=1, keepdims=True
        ) - cosines <= pivot_distances * math.sin(radius)
        cell_mask = (
            (pivot_indices < nearest_pivot[:, None])
            & (angles <= min_angle + 2 * radius)
            & near_boundary
        )
        in_core = min_angle <= self._radius / 2 - _ANGLE_TOLERANCE
        core_mask = (
            cell_mask | ((pivot_indices == nearest_pivot[:, None]) & ~in_core)
        ) & (angles <= 1.5 * radius)
        replica_mask = np.stack([cell_mask, core_mask], axis=2).reshape(
            len(normalized), -1
        )
        home_cells = 2 * (first_id + nearest_pivot) + in_core[:, 0]
        return zip(
            home_cells.tolist(),
            (2 * first_id + np.flatnonzero(row) for row in replica_mask),
            strict=True,
        )

    def place(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's home cell and the cells it is replicated to."""
        assignments = [(0, [])] * len(vectors)
        for rows, matrix in _iter_matrices_by_dimension(vectors):
            for start in range(
                0, len(rows) if matrix.shape[1] in self._by_length else 0, _STRIP_ROWS
            ):
                chunk = slice(start, start + _STRIP_ROWS)
                for row, (home_cell, replica_cells) in zip(
                    rows[chunk],
                    self._place_strip(_l2_normalize(matrix[chunk])),
                    strict=True,
                ):
                    assignments[row] = home_cell, replica_cells.astype(np.int32)
        return pa.array(assignments, _CELL_ASSIGNMENT_TYPE)


def _assign_tiles(assignments: DataFrame, block_rows: int) -> DataFrame:
    """Return one row per vector and tile (cell, low, high). In each cell, replica blocks follow the home blocks."""
    cells = posexplode(array_prepend("visits", col("home"))).alias("visit", "cell")
    members = assignments.select("node", "copies", "vector", cells)
    is_home = col("visit") == 0
    home_blocks = col("own")
    replica_blocks = col("guests")
    block_counts = members.groupBy("cell").agg(
        ceil(count_if(is_home) / block_rows).alias("own"),
        ceil(count_if(~is_home) / block_rows).alias("guests"),
    )
    is_core = col("cell") % 2 == 1
    # Safe to broadcast: there are only two cells per pivot.
    members = members.join(
        broadcast(
            block_counts.filter((home_blocks > 0) & ~(is_core & (replica_blocks == 0)))
        ),
        "cell",
    )
    block = when(is_home, pmod(xxhash64("node"), home_blocks)).otherwise(
        home_blocks + pmod(xxhash64("node"), replica_blocks)
    )
    other_blocks = sequence(
        when(is_home & is_core, home_blocks).otherwise(0),
        home_blocks - 1 + when(is_home, replica_blocks).otherwise(0),
    )
    paired = members.withColumn("block", block).withColumn(
        "other", explode(other_blocks)
    )
    low = least("block", "other").alias("low")
    high = greatest("block", "other").alias("high")
    return paired.select("cell", low, high, "block", "node", "copies", "vector")


def _find_candidates(
    normalized: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray | None,
    threshold: float,
) -> Iterator[tuple]:
    """Yield the left and right candidate rows for each chunk of ``left_rows``. Self-join if ``right_rows`` is None.

    Uses single precision, which is twice as fast, and lowers the threshold by more than the worst-case rounding error.
    """
    vectors_f32 = normalized.astype(np.float32)
    other_rows = left_rows if right_rows is None else right_rows
    cutoff = threshold - (normalized.shape[1] + 4) * np.finfo(np.float32).eps
    other_vectors = vectors_f32[other_rows]
    for start in range(0, len(left_rows), _STRIP_ROWS):
        left = left_rows[start : start + _STRIP_ROWS]
        offset = start if right_rows is None else 0
        is_candidate = vectors_f32[left] @ other_vectors[offset:].T >= cutoff
        if right_rows is None:
            is_candidate[:, : len(left)] = np.triu(is_candidate[:, : len(left)], 1)
        if (has_candidate := is_candidate.any(axis=1)).any():
            yield left[has_candidate], other_rows[offset:][
                is_candidate[has_candidate].any(axis=0)
            ]


def _verify_links(
    matrix: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    cosines: np.ndarray,
    threshold: float,
) -> np.ndarray:
    linked = cosines >= threshold - _COSINE_TOLERANCE
    for row, column in np.argwhere(linked & (cosines < threshold + _COSINE_TOLERANCE)):
        a, b = matrix[left[row]], matrix[right[column]]
        linked[row, column] = a @ b / (math.sqrt(a @ a) * math.sqrt(b @ b)) >= threshold
    return linked


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector's neighbour count and the root of its connected component within the tile."""
    nodes, copies, block = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    neighbours = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    for rows, matrix in _iter_matrices_by_dimension(tile["vector"].combine_chunks()):
        left_rows = np.flatnonzero(block[rows] == low)
        right_rows = np.flatnonzero(block[rows] == high)
        normalized = _l2_normalize(matrix)
        for left, right in _find_candidates(
            normalized, left_rows, None if low == high else right_rows, threshold
        ):
            linked = _verify_links(
                matrix, left, right, normalized[left] @ normalized[right].T, threshold
            )
            if low == high:
                linked &= left[:, None] < right
            left_tile_rows = rows[left]
            right_tile_rows = rows[right]
            neighbours[left_tile_rows] += linked @ copies[right_tile_rows]
            neighbours[right_tile_rows] += copies[left_tile_rows] @ linked
            new_left, new_right = np.nonzero(
                linked & (labels[left_tile_rows, None] != labels[right_tile_rows])
            )
            merge_labels(labels, left_tile_rows[new_left], right_tile_rows[new_right])
    has_links = neighbours > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[labels[has_links]],
            "neighbours": neighbours[has_links],
        }
    )


def _core_links(assignments: DataFrame) -> DataFrame:
    members = assignments.filter("home % 2 = 1").select("home", "node", "copies")
    cores = with_group_totals(
        members, ["home"], {"root": F.min("node"), "members": F.sum("copies")}
    )
    return cores.selectExpr("node", "root", "members - copies AS neighbours")


def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.9,
    layout: JoinLayout | None = None,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link all pairs of rows whose cosine similarity, in double precision, is at least ``threshold``.

    Returns one row per input row: its id, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the minimum id in its connected component) and ``kept`` (whether its id equals ``component_id``).

    Null, empty and zero vectors, and those with a null or non-finite element, have no links. Vectors of different
    dimensions never link. Identical vectors, including duplicate rows, always link and are deduplicated before the
    join. Rows with a null id link too, but ``component_id`` is null only if the component has no other id. Other
    columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    layout = layout or JoinLayout()
    vector = vectors[vector_column]
    rows = vectors.select(
        vectors[id_column].alias("id"),
        vector.alias("vector"),
        _is_valid_vector(vector).alias("usable"),
    )
    valid_rows = rows.filter("usable")

    sample_size = min(
        max(rows.count() // layout.cell_rows, layout.min_pivots), layout.max_pivots
    )
    sample = (
        bounded_sample(valid_rows.select("id", "vector"), "id", sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    pivots = _Pivots(sample, threshold)

    def assign_cells(batch: pa.Array) -> pa.Array:
        return pivots.place(batch)

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, threshold)

    distinct = valid_rows.groupBy("vector").agg(count("*").alias("copies"))
    assignments = distinct.withColumn(
        "place",
        arrow_udf(assign_cells, "struct<home int, visits array<int>>")("vector"),
    )
    # Materialize so that the generated node ids cannot change on recomputation.
    assignments = materialize(
        assignments.select(
            monotonically_increasing_id().alias("node"), "vector", "copies", "place.*"
        )
    )
    tiles = _assign_tiles(assignments, layout.block_rows).groupBy("cell", "low", "high")
    links = materialize(
        tiles.applyInArrow(join_tile, "node long, root long, neighbours long").union(
            _core_links(assignments)
        )
    )

    members = lookup_join(
        valid_rows, assignments.select("vector", "node", "copies"), ["vector"], "inner"
    )
    members = materialize(members.select("id", "node", "copies"))
    grouped = with_component_ids(
        members, links.filter("node != root").select("node", "root")
    )
    totals = links.groupBy("node").agg(F.sum("neighbours").alias("neighbours"))
    n_links = (zeroifnull("neighbours") + col("copies") - 1).alias("n_links")
    linked = lookup_join(grouped, totals, ["node"]).select(
        "id", n_links, "component_id"
    )
    return linked.union(rows.filter("NOT usable").select("id", lit(0), "id")).select(
        col("id").alias(id_column),
        "n_links",
        "component_id",
        expr("id <=> component_id").alias("kept"),
    )
