"""Near-duplicate detection using SimHash and pigeonhole blocking (Charikar 2002; Manku et al. 2007).

Each fingerprint is split into d + 3 blocks. Two fingerprints within Hamming distance d match on at least three
blocks, so joining on every combination of three blocks finds all such pairs. At d = 2 this gives ten join keys of
about 38 bits, on which unrelated fingerprints rarely collide even among tens of billions.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    map_from_arrays,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from pricetrail.llm.batches import bounded_slices, map_texts
from pricetrail.llm.characters import split_segments
from pricetrail.llm.components import (
    LINK_SCHEMA,
    merge_labels,
    build_star_links,
    with_component_ids,
)
from pricetrail.operators.joins import lookup_join
from pricetrail.sources.workspace import materialize, materialize_with_metrics

_SEED = 42
_SHARED_BLOCKS = 3
_BUCKET_KEY = ["free_bits", "shared_blocks"]
_VERIFY_BATCH_SIZE = 1 << 16


def _shingle_hashes(text: str, width: int) -> Iterator[np.ndarray]:
    """Yield XXH64 shingle hashes, one segment at a time. On bytes, ``lower`` and ``split`` are ASCII-only."""
    words, has_shingles = [], False
    for segment in split_segments(text):
        words += segment.encode().lower().split()
        if (count := len(words) - width + 1) > 0:
            shingles = map(
                b" ".join,
                zip(*(words[offset:] for offset in range(width)), strict=False),
            )
            yield np.fromiter(
                map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", count
            )
            words, has_shingles = words[count:], True
    if words and not has_shingles:
        yield np.array([xxh64_intdigest(b" ".join(words), _SEED)], "<u8")


def _fingerprint(text: str, width: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in _shingle_hashes(text, width):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash as a long: a bit is set if it is set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle counts. A text with
    fewer than ``shingle_words`` words forms a single shingle; a null text or one without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(
        text,
        lambda texts: [_fingerprint(doc_text, shingle_words) for doc_text in texts],
        "long",
    )


def _split_mask(free_bits: int, max_distance: int) -> list[int]:
    """Split a signed bitmask into blocks and return a mask for each combination that may hold all differing bits."""
    bits = np.array(
        [1 << position for position in range(64) if free_bits >> position & 1],
        np.uint64,
    ).view(np.int64)
    blocks = [
        sum(block.tolist())
        for block in np.array_split(bits, max_distance + _SHARED_BLOCKS)
    ]
    return sorted(
        {sum(combination) for combination in combinations(blocks, max_distance)}
    )


def _build_candidate_buckets(
    fingerprints_df: DataFrame, max_distance: int, bucket_limit: int
) -> Iterator[DataFrame]:
    """Yield buckets of at most ``bucket_limit`` fingerprints, such that every near-duplicate pair shares a bucket.

    Members of an oversized bucket differ only in the bits outside its key, so pigeonhole blocking is reapplied to
    those free bits. This terminates because n free bits allow only 2^n distinct fingerprints.
    """
    pending_df, oversized_masks = fingerprints_df.withColumn(
        "free_bits", lit(-1).cast("long")
    ), [-1]
    while oversized_masks:
        mask_splits = [
            lit(_split_mask(mask, max_distance)).cast("array<long>")
            for mask in oversized_masks
        ]
        submasks = map_from_arrays(
            lit(oversized_masks).cast("array<long>"), array(*mask_splits)
        )[col("free_bits")]
        keyed_df = pending_df.distinct().select(
            "node", explode(submasks).alias("free_bits")
        )
        keyed_df = keyed_df.withColumn(
            "shared_blocks", col("node").bitwiseOR(col("free_bits"))
        )
        sizes_df = keyed_df.groupBy(*_BUCKET_KEY).count().filter("count > 1")
        within_limit = col("count") <= bucket_limit
        candidates_df, metrics = materialize_with_metrics(
            lookup_join(keyed_df, sizes_df, _BUCKET_KEY, "inner"),
            crowded=collect_set(when(~within_limit, col("free_bits"))),
        )
        yield candidates_df.filter(within_limit).groupBy(*_BUCKET_KEY).agg(
            collect_list("node").alias("members")
        ).select("members")
        pending_df, oversized_masks = candidates_df.filter(~within_limit).select(
            "node", "free_bits"
        ), list(metrics.crowded)


def _verify_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within each bucket and emit only the edges needed to connect near-duplicate pairs."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for row_slice in bounded_slices(sizes, _VERIFY_BATCH_SIZE):
            members = batch["members"][row_slice].flatten().to_numpy()
            bucket_ends = np.repeat(np.cumsum(sizes[row_slice]), sizes[row_slice])
            nodes, node_indices = np.unique(members, return_inverse=True)
            labels = np.arange(len(nodes))
            left = np.arange(len(members))
            for offset in range(1, sizes[row_slice].max()):
                left = left[left + offset < bucket_ends[left]]
                distances = np.bitwise_count(
                    (members[left] ^ members[left + offset]).view(np.uint64)
                )
                matches = left[distances <= max_distance]
                merge_labels(
                    labels, node_indices[matches], node_indices[matches + offset]
                )
            yield build_star_links(nodes, labels)


def group_fingerprints(
    df: DataFrame, max_distance: int = 2, bucket_limit: int = 1024
) -> DataFrame:
    """Add ``component_id``, the minimum id in each connected component, to (id, fingerprint) rows.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives. Identical
    fingerprints are deduplicated for the search, and ``bucket_limit`` only controls when a bucket is split.
    """
    if max_distance < 0 or bucket_limit < 2**max_distance:
        raise ValueError(
            "max_distance must not be negative, and bucket_limit at least 2 to the power of it"
        )
    df = materialize(df.select("id", col("fingerprint").alias("node")))
    buckets_df = reduce(
        DataFrame.union,
        _build_candidate_buckets(df.select("node"), max_distance, bucket_limit),
    )
    edges_df = buckets_df.mapInArrow(
        partial(_verify_buckets, max_distance=max_distance), LINK_SCHEMA
    )
    return with_component_ids(df, edges_df).select(
        "id", col("node").alias("fingerprint"), "component_id"
    )


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, its :func:`simhash` as ``fingerprint``, and its group's minimum id as ``component_id``.

    Null and empty texts have fingerprint 0 and are grouped normally. Duplicate rows are preserved. Rows with null ids
    are grouped too, but ``component_id`` is null only if every id in the group is null. Other columns are ignored, and
    empty input produces empty output.
    """
    fingerprint = simhash(documents[text_column], shingle_words)
    fingerprints_df = documents.select(
        documents[id_column].alias("id"), fingerprint.alias("fingerprint")
    )
    return group_fingerprints(fingerprints_df, max_distance).withColumnRenamed(
        "id", id_column
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping all columns of the row with the minimum id in each :func:`simhash_groups` group.

    Null ids sort last. Ties on id are broken by a hash of the text, and duplicate rows are kept only once.
    """
    doc_id = documents[id_column]
    text = documents[text_column]
    key = struct(
        doc_id.isNull().alias("nameless"),
        doc_id.alias("id"),
        xxhash64(text).alias("text"),
    )
    keyed_df = documents.select(
        key.alias("key"), text.alias("text"), struct("*").alias("row")
    )
    groups_df = simhash_groups(keyed_df, shingle_words, max_distance, id_column="key")
    representatives_df = groups_df.filter("key = component_id").select("key").distinct()
    # Materialized keys are read back as nullable. Matching that exact type lets the join reuse the preceding shuffle.
    deduped_df = keyed_df.select(
        col("key").cast(representatives_df.schema["key"].dataType), "row"
    ).dropDuplicates(["key"])
    return deduped_df.join(representatives_df, "key").select("row.*")
