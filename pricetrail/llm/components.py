"""Group near duplicates into connected components without enumerating all pairs in a component."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from pricetrail.operators.graphs import connected_components
from pricetrail.operators.joins import lookup_join, with_group_totals
from pricetrail.sources.workspace import materialize_with_metrics

LINK_SCHEMA = "node long, root long"
# Number of edges a task contracts at a time.
LINKS_PER_TASK = 500_000


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge ``left`` and ``right`` with vectorized union-find, setting each label in place to its set's minimum index."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def build_star_links(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Link each non-root node to its root, which keeps every component connected with the fewest edges."""
    is_non_root = labels != np.arange(len(labels))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[labels[is_non_root]]}
    )


def _contract_buffered_links(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[column].to_numpy() for column in ("node", "root") for batch in held]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    labels = np.arange(len(nodes))
    merge_labels(labels, *np.split(node_indices, 2))
    return build_star_links(nodes, labels)


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LINKS_PER_TASK:
            yield _contract_buffered_links(buffer)
            buffer = []
    if buffer:
        yield _contract_buffered_links(buffer)


def with_component_ids(df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``id`` among rows whose ``node`` is in the same component of ``edges_df``.

    Each task first contracts a bounded subset of the edges into star graphs, so the distributed iteration runs on
    fewer edges and shorter paths. Skew is supported: a component may contain any fraction of the rows.
    """
    edges_df, metrics = materialize_with_metrics(edges_df)
    coalesced_df = edges_df.coalesce(
        max(1, math.ceil(metrics.row_count / LINKS_PER_TASK))
    )
    roots_df = connected_components(
        coalesced_df.mapInArrow(_contract_partition, LINK_SCHEMA)
    )
    joined_df = lookup_join(df, roots_df, ["node"]).withColumn(
        "root", coalesce("root", "node")
    )
    return with_group_totals(joined_df, ["root"], {"component_id": F.min("id")}).drop(
        "root"
    )
