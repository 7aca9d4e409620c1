"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. All filters use the same size and hash functions, and are
stored slot by slot, with one bit per language. The AND of an n-gram's slots is then the bitmask of all languages that
contain it. A text's hits are counted per language and corrected for each filter's false positive rate, and the
language with the highest score is predicted.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from pricetrail.llm.batches import (
    limit_arrow_batches,
    map_texts,
    text_slices,
    encode_utf8,
)
from pricetrail.llm.characters import TextBlock, iter_blocks
from pricetrail.sources.workspace import materialize, temporary_workspace

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Unigrams distinguish scripts and alphabets; longer n-grams capture short words and suffixes.
ORDERS = (1, 3, 5)

# Odd 32-bit multipliers: one to combine characters into an n-gram hash, and one per Bloom filter hash function.
_HASH_MULTIPLIER = 0x9E3779B1
_PROBE_MULTIPLIERS = (0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_MAX_BUFFERED_NGRAMS = 1 << 23


def _normalize_letter(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def _hash_ngrams(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield positions and 32-bit hashes of within-word n-grams for each order. Word boundaries count as characters."""
    symbols = block.translate(_normalize_letter)
    is_letter = symbols != 0
    hashes = np.ones(len(symbols), np.uint32)
    for order in range(1, min(max(ORDERS), len(symbols)) + 1):
        count = len(symbols) - order + 1
        hashes = (hashes[:count] + symbols[order - 1 :]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 15
        if order in ORDERS:
            interior_masks = [
                is_letter[offset : offset + count]
                for offset in range(1, order - 1) or range(order)
            ]
            positions = np.flatnonzero(np.logical_and.reduce(interior_masks))
            yield positions, hashes[positions]


def _bloom_filter_slots(hashes: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (
        hashes * multiplier >> 33 - size.bit_length()
        for multiplier in _PROBE_MULTIPLIERS
    )


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters by language, in descending training size. Bit b of ``planes[p, slot]`` is for language 8p + b."""

    languages: Sequence[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def build(
        cls, ngrams: dict[str, np.ndarray], slots_per_ngram: int
    ) -> "LanguageFilters":
        """Build a Bloom filter from each language's n-gram hashes, sizing all filters for the largest set."""
        size = (
            2
            << (
                slots_per_ngram * max(map(len, ngrams.values()), default=0) // 2
            ).bit_length()
        )
        planes = np.zeros((-(-len(ngrams) // 8), size), np.uint8)
        fill_ratios = []
        for language_index, hashes in enumerate(ngrams.values()):
            slots = np.unique(np.concatenate(list(_bloom_filter_slots(hashes, size))))
            planes[language_index // 8, slots] |= 1 << language_index % 8
            fill_ratios.append(min(len(slots), size - 1) / size)
        return cls(
            list(ngrams), planes, np.array(fill_ratios) ** len(_PROBE_MULTIPLIERS)
        )

    def shares(self, texts: list[str]) -> np.ndarray:
        """Return an unbiased estimate of the fraction of each text's n-grams that each language contains."""
        hits = np.zeros((len(texts), len(self.planes), 8))
        totals = np.zeros((len(texts), 1))
        for block in iter_blocks(texts):
            for positions, hashes in _hash_ngrams(block):
                segments, slots = block.segment_of(positions), list(
                    _bloom_filter_slots(hashes, self.planes.shape[1])
                )
                for plane_index, plane in enumerate(self.planes):
                    masks = np.bitwise_and.reduce(
                        [plane.take(probe_slots) for probe_slots in slots]
                    )
                    mask_counts = np.bincount(
                        segments << 8 | masks, minlength=len(block.rows) << 8
                    ).reshape(-1, 256)
                    np.add.at(
                        hits[:, plane_index], block.rows, mask_counts @ _BITS_OF_BYTE
                    )
                np.add.at(totals[:, 0], block.rows, mask_counts.sum(axis=1))
        hit_rates = hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            totals, 1
        )
        return (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Return the predicted language and its n-gram match score for each text."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        scores = self.shares(texts).clip(0, 1)
        return [
            (
                (self.languages[best_index], score)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, best_index, score in zip(
                texts, scores.argmax(axis=1), scores.max(axis=1).tolist(), strict=True
            )
        ]


def _build_count_batch(language: str, hashes: list[np.ndarray]) -> pa.RecordBatch:
    ngrams, counts = np.unique(np.concatenate(hashes), return_counts=True)
    return pa.record_batch(
        {
            "lang": pa.repeat(language, len(ngrams)),
            "ngram": ngrams.view(np.int32),
            "count": counts,
        }
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffers, buffered_count = defaultdict(list), 0
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = text_slices(batch["text"].filter(pc.equal(batch["lang"], language)))
            for _, hashes in (
                ngrams
                for chunk in texts
                for block in iter_blocks(chunk)
                for ngrams in _hash_ngrams(block)
            ):
                buffers[language].append(hashes)
                if (
                    buffered_count := buffered_count + len(hashes)
                ) >= _MAX_BUFFERED_NGRAMS:
                    yield from starmap(_build_count_batch, buffers.items())
                    buffers, buffered_count = defaultdict(list), 0
    yield from starmap(_build_count_batch, buffers.items())


def train_language_filters(
    documents: DataFrame,
    min_rate: float = 1e-5,
    min_relative_rate: float = 0.25,
    slots_per_ngram: int = 10,
    *,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageFilters:
    """Count the n-grams in all labelled documents and build a Bloom filter of each language's typical n-grams.

    An n-gram is typical if it makes up at least ``min_rate`` of the language's n-grams, and that rate is at least
    ``min_relative_rate`` times its maximum rate in any language, which filters out quotations and mislabelled text.
    The first rule limits the data collected to the driver to 1 / ``min_rate`` hashes for each of at most
    :data:`MAX_LANGUAGES` languages.

    Rows with a null language or without letters are ignored. Duplicate rows are counted each time.
    """
    limit_arrow_batches(documents.sparkSession)
    language = documents[language_column].cast("string")
    text = encode_utf8(documents[text_column])
    texts = documents.filter(language.isNotNull()).select(
        language.alias("lang"), text.alias("text")
    )
    partial_counts = texts.mapInArrow(
        _count_ngrams, "lang string, ngram int, count long"
    )
    with temporary_workspace(documents.sparkSession) as workspace:
        counts = materialize(
            partial_counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count")),
            workspace,
        )
        totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
        languages = [
            row.lang
            for row in totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
        ]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"{language_column} has more than {MAX_LANGUAGES} distinct values"
            )
        rate = col("count") / col("total")
        frequent = counts.join(broadcast(totals), "lang").filter(rate >= min_rate)
        with_max_rate = frequent.withColumn(
            "highest", F.max(rate).over(Window.partitionBy("ngram"))
        )
        typical = (
            with_max_rate.filter(rate >= min_relative_rate * col("highest"))
            .select("lang", "ngram")
            .toArrow()
        )
    ngrams = {
        name: typical.filter(pc.field("lang") == name)["ngram"]
        .to_numpy()
        .view(np.uint32)
        for name in languages
    }
    return LanguageFilters.build(ngrams, slots_per_ngram)


def identify_languages(
    documents: DataFrame,
    filters: LanguageFilters,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``lang_pred`` and ``score``, the fraction of its n-grams found in the predicted language.

    Each text is processed in full, independently and without a shuffle, so null ids and duplicate rows are preserved.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if no language was trained. Ties
    are broken in favour of the language with more training text. Other columns are ignored.
    """
    prediction = map_texts(
        documents[text_column],
        filters.predict,
        "struct<lang_pred string, score double>",
    )
    return documents.select(id_column, prediction.alias("prediction")).select(
        id_column, "prediction.*"
    )
