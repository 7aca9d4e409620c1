"""Detect short test items in long documents with size-partitioned MinHash containment search and exact verification.

An item's *containment* in a document is the fraction of its distinct word shingles that occur in the document. Jaccard
similarity does not measure this (ten shingles out of 20,000 give 0.0005), so fixed-length signatures are not compared
directly. Instead, following Broder (1997) and the size partitioning of Zhu et al. (2016):

1. Items are partitioned by size, in powers of two. An item's MinHash signature is its k smallest shingle hashes. Each
   partition derives k from its upper size bound, so a contained item always matches part of its signature.
   Shingles common to many items, such as those of a question template, are excluded when enough others remain.
   Otherwise each of those items would be paired with every document that contains the template.
2. For each partition, a document's sketch is its smallest hashes, up to the partition's maximum signature value. The
   sketch therefore grows with the document and includes every signature value whose shingle occurs in it.
3. Sketches are joined with signatures. Pairs with enough matching values become candidates.
4. Candidates are verified against the actual shingles. Items are batched into one pass over a document, so a page
   that contains a whole benchmark is not rescanned for each item.

The corpus is read once and is not shuffled: a Bloom filter per partition discards unlikely matches during the scan.
"""

import math
import unicodedata
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    inline,
    lit,
    pmod,
    sha2,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from pricetrail.functions.evaluation import optimizer_barrier
from pricetrail.llm.batches import map_rows, map_texts
from pricetrail.llm.characters import (
    iter_blocks,
    find_words,
    split_segments,
    shingle_hashes,
)
from pricetrail.operators.joins import lookup_join, with_group_totals
from pricetrail.sources.workspace import materialize

# Extra signature values beyond the minimum, so that a single common phrase does not produce a candidate.
_SPARE_VALUES = 2
# A shingle that occurs in at least this many items is treated as template text.
_TEMPLATE_ITEMS = 16
# Maximum number of 64-bit words (8 MB) in each partition's Bloom filter; there are at most 32 partitions. A saturated
# filter sends more sketches to the join but does not change the result.
MAX_FILTER_WORDS = 1 << 20
# Four 6-bit fields of a hash select the bits within a filter word, and the higher bits select the word.
_BIT_FIELDS = (0, 6, 12, 18)
_WORD_FIELD = 24
# Approximate number of candidate item shingles that a task keeps in memory while scanning a document.
SHINGLES_PER_PASS = 1 << 16

_ITEM_SCHEMA = "struct<words string, size int, required int, partition int, signature_length int, hashes array<long>>"
_CANDIDATE_DOCUMENT_SCHEMA = (
    "struct<words string, sketch array<struct<partition int, value long>>>"
)


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


def _normalize_text(text: str) -> str:
    """Return the text's words, lowercased and joined by single spaces."""
    symbols = (
        np.maximum(block.translate(_normalize_character), ord(" ")).astype("<u4")
        for block in iter_blocks([text])
    )
    return " ".join(
        filter(
            None,
            (
                " ".join(chunk.tobytes().decode("utf-32-le").split())
                for chunk in symbols
            ),
        )
    )


def _hash_shingles(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash, as a non-negative long, and the index of its source text."""
    word_hashes, rows = [], []
    for block in iter_blocks(texts):
        words = find_words(block.translate(_normalize_character))
        word_hashes.append(words.hashes)
        rows.append(block.rows[block.segment_of(words.starts)])
    hashes, text_indices = shingle_hashes(
        np.concatenate(word_hashes), np.concatenate(rows), width
    )
    return (hashes >> 1).view(np.int64), text_indices


def _describe_items(
    texts: list[str], width: int, threshold: float
) -> list[tuple | None]:
    hashes, rows = _hash_shingles(texts, width)
    items = []
    for text, item_hashes in zip(
        texts,
        np.split(hashes, np.searchsorted(rows, range(1, len(texts)))),
        strict=True,
    ):
        values = np.unique(item_hashes)
        partition = (len(values) - 1).bit_length()
        required, upper_required = (
            math.ceil(threshold * size - 1e-9) for size in (len(values), 1 << partition)
        )
        length = (1 << partition) - upper_required + 1 + _SPARE_VALUES
        items.append(
            (_normalize_text(text), len(values), required, partition, length, values)
            if len(values)
            else None
        )
    return items


def _build_signatures(distinct_items: DataFrame) -> DataFrame:
    """Return one row per item and signature ``value``, with the minimum number of matches required as ``quorum``."""
    max_missing = col("size") - col("required")
    item_columns = ["item", "partition", "signature_length", "size", "required"]
    values = distinct_items.select(*item_columns, explode("hashes").alias("value"))
    values = with_group_totals(
        values, ["value"], {"commonness": floor(F.count("*") / _TEMPLATE_ITEMS)}
    )
    ranked = values.groupBy(*item_columns).agg(
        sort_array(collect_list(struct("commonness", "value"))).alias("ranked")
    )
    bottom_k = F.slice("ranked", 1, col("signature_length"))
    signature = F.filter(
        bottom_k, lambda entry, rank: (rank <= max_missing) | (entry["commonness"] == 0)
    )["value"]
    # The quorum is the number of values that still match if every allowed missing shingle is in the signature.
    signatures = ranked.withColumn("signature", signature).withColumn(
        "quorum", F.size("signature") - max_missing
    )
    return materialize(
        signatures.select(
            "item", "quorum", "partition", explode("signature").alias("value")
        )
    )


class _PartitionIndex(NamedTuple):
    """Bounds and Bloom filter for one item size partition, used to prefilter documents during the scan."""

    number: int
    ceiling: int
    quorum: int
    filter_words: np.ndarray

    def may_hold(self, values: np.ndarray) -> np.ndarray:
        words = self.filter_words[
            (values >> _WORD_FIELD) & (len(self.filter_words) - 1)
        ]
        return np.logical_and.reduce(
            [words >> (values >> field & 63) & 1 for field in _BIT_FIELDS]
        )


def _build_partition_indexes(signatures: DataFrame) -> list[_PartitionIndex]:
    bounds = (
        signatures.groupBy("partition")
        .agg(F.max("value"), F.min("quorum"), F.count("*"))
        .collect()
    )
    sizes = {
        partition_id: min(2 << count.bit_length(), MAX_FILTER_WORDS)
        for partition_id, _, _, count in bounds
    }
    size = lit([sizes.get(partition_id, 1) for partition_id in range(32)])[
        col("partition")
    ]
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(value, {field}) & 63))"
            for field in _BIT_FIELDS
        )
    )
    word_index = (shiftright("value", _WORD_FIELD) % size).alias("place")
    filter_table = (
        signatures.groupBy("partition", word_index)
        .agg(bit_or(bits).alias("word"))
        .toArrow()
    )
    partition_ids, word_indices, words = (
        column.to_numpy() for column in filter_table.columns
    )
    partitions = [
        _PartitionIndex(*bound[:3], np.zeros(sizes[bound.partition], np.int64))
        for bound in bounds
    ]
    for partition in partitions:
        in_partition = partition_ids == partition.number
        partition.filter_words[word_indices[in_partition]] = words[in_partition]
    return partitions


def _sketch_documents(
    texts: list[str], width: int, partitions: list[_PartitionIndex]
) -> list[tuple | None]:
    hashes, rows = _hash_shingles(texts, width)
    sketches = [set() for _ in texts]
    for partition in partitions:
        in_range = np.flatnonzero(hashes <= partition.ceiling)
        hits = in_range[partition.may_hold(hashes[in_range])]
        hits = hits[np.bincount(rows[hits])[rows[hits]] >= partition.quorum]
        for row, value in zip(rows[hits].tolist(), hashes[hits].tolist(), strict=True):
            sketches[row].add((partition.number, value))
    return [
        (_normalize_text(text), sorted(sketch)) if sketch else None
        for text, sketch in zip(texts, sketches, strict=True)
    ]


def _candidates(suspects: DataFrame, signatures: DataFrame) -> DataFrame:
    sketches = suspects.select("suspect", inline("sketch")).distinct()
    matches = lookup_join(
        sketches, signatures, ["partition", "value"], "inner"
    ).groupBy("suspect", "item", "quorum")
    return matches.count().filter("count >= quorum").select("suspect", "item")


def _iter_shingles(normalized: str, width: int) -> Iterator[tuple[str, ...]]:
    """Yield each shingle as a tuple of words, splitting long texts one segment at a time."""
    words, has_yielded = [], False
    for segment in split_segments(normalized):
        words += segment.split()
        if (count := len(words) - width + 1) > 0:
            yield from zip(*(words[offset:] for offset in range(width)), strict=False)
            words, has_yielded = words[count:], True
    if words and not has_yielded:
        yield tuple(words)


def _count_shared_shingles(document: str, items: list[str], width: int) -> list[int]:
    """Count each item's distinct shingles that occur in the document. Only item shingles are kept in memory."""
    item_shingles = [set(_iter_shingles(item, width)) for item in items]
    matched = set().union(*item_shingles).intersection(_iter_shingles(document, width))
    return [len(shingles & matched) for shingles in item_shingles]


def _verify_candidates(
    candidates: DataFrame, suspects: DataFrame, width: int
) -> DataFrame:
    """Return the candidates with enough ``shared`` shingles, scanning each document once per bounded batch of items."""
    candidates = materialize(
        candidates.select(
            "suspect", struct("item", "size", "required", "words").alias("each")
        )
    )
    passes = {"passes": ceil(F.sum("each.size") / SHINGLES_PER_PASS)}
    batches = with_group_totals(candidates, ["suspect"], passes).groupBy(
        "suspect", pmod(xxhash64("each.item"), "passes").alias("pass")
    )
    texts = suspects.select("suspect", "words").distinct()
    batches_with_text = lookup_join(
        batches.agg(collect_list("each").alias("each")), texts, ["suspect"], "inner"
    )
    shared = map_rows(
        partial(_count_shared_shingles, width=width),
        "array<int>",
        "words",
        "each.words",
    )
    pairs = batches_with_text.withColumn("shared", shared).select(
        "suspect", inline(arrays_zip("each", "shared"))
    )
    return pairs.filter("shared >= each.required").select(
        "suspect", "each.item", "each.size", "shared"
    )


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return all pairs of a document and an (item_id, text) item with a containment of at least ``threshold``.

    Output columns: the document id, ``item_id``, ``shared_shingles``, ``item_shingles`` and ``containment``.

    Words are runs of letters, marks and digits, so matching ignores case, punctuation and whitespace. A text shorter
    than ``shingle_words`` forms a single shingle, so such an item only matches a document with exactly the same words.
    Null texts, texts without words and empty tables produce no matches. Duplicate rows count once, null ids are
    reported as null, and other columns are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be in (0, 1], and a shingle needs at least one word"
        )
    item = map_texts(
        items["text"],
        partial(_describe_items, width=shingle_words, threshold=threshold),
        _ITEM_SCHEMA,
    )
    items = items.select("item_id", optimizer_barrier(item).alias("item")).filter(
        "item IS NOT NULL"
    )
    items = materialize(
        items.select("item_id", sha2("item.words", 256).alias("item"), "item.*")
    )
    distinct_items = items.drop("item_id").distinct()
    signatures = _build_signatures(distinct_items)

    sketch = partial(
        _sketch_documents,
        width=shingle_words,
        partitions=_build_partition_indexes(signatures),
    )
    candidate_doc = optimizer_barrier(
        map_texts(documents[text_column], sketch, _CANDIDATE_DOCUMENT_SCHEMA)
    )
    candidate_docs = documents.select(
        documents[id_column].alias("id"), candidate_doc.alias("suspect")
    ).filter("suspect IS NOT NULL")
    candidate_docs = materialize(
        candidate_docs.select(
            "id", sha2("suspect.words", 256).alias("suspect"), "suspect.*"
        )
    )

    # Documents and items are keyed by content hash from here on, so duplicates are processed once.
    candidates = lookup_join(
        _candidates(candidate_docs, signatures), distinct_items, ["item"], "inner"
    )
    verified = _verify_candidates(candidates, candidate_docs, shingle_words)
    matches = lookup_join(
        verified, items.select("item", "item_id").distinct(), ["item"]
    )
    return lookup_join(
        candidate_docs.select("id", "suspect").distinct(), matches, ["suspect"], "inner"
    ).select(
        col("id").alias(id_column),
        "item_id",
        col("shared").alias("shared_shingles"),
        col("size").alias("item_shingles"),
        (col("shared") / col("size")).alias("containment"),
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all columns and any remaining duplicates.

    Each row is evaluated on its own text, even if its id is null or not unique.
    """
    text = documents[text_column]
    join_key = struct(documents[id_column].alias("id"), xxhash64(text).alias("text"))
    keyed = documents.select(join_key.alias("key"), text.alias("text"))
    matches = find_contamination(
        keyed, items, threshold, shingle_words, id_column="key"
    )
    # Materialize the keys so Spark knows their size and shuffles the corpus only if they are too large to broadcast.
    contaminated = materialize(matches.select("key").distinct())
    return documents.join(contaminated, join_key == contaminated["key"], "left_anti")
