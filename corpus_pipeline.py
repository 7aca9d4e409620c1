"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` Parquet tables. Every stage except the last preserves its input columns, regardless of their names,
and every stage returns an empty DataFrame for empty input.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from pricetrail.llm.decontamination import drop_contaminated
from pricetrail.llm.packing import pack_documents
from pricetrail.llm.pii import redact_pii
from pricetrail.llm.quality import MIN_SCORE, quality_score
from pricetrail.llm.queries import (
    END_OF_DOCUMENT,
    labelled_quality_model,
    read_corpus_table,
    tokenizer_file,
)
from pricetrail.llm.simhash import drop_near_duplicates
from pricetrail.sources.workspace import materialize

log = logging.getLogger(__name__)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows rejected by the quality classifier. Only the text is scored, with null treated as empty.

    If there are no usable labels to train on, the input is returned unchanged.
    """
    model = labelled_quality_model(spark, sf_dir)
    if not model.terms:
        log.warning(
            "%s has no labelled document, so none is rejected for its quality", sf_dir
        )
        return docs
    return docs.filter(quality_score(docs["text"], model) >= MIN_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop SimHash near duplicates, keeping the lowest id per group. Null and empty texts form a single group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. All rows are kept; null text stays null."""
    redacted = docs.withColumn("text", redact_pii(docs["text"]))
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their token ids.

    A null or empty text produces a single end-of-document token.
    """
    return pack_documents(docs, tokenizer_file(), END_OF_DOCUMENT).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_redaction", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result to shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
