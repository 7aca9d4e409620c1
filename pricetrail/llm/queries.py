"""Queries that run each corpus operator with production settings on a directory of Parquet tables."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from pricetrail.llm import pii, secret_scan
from pricetrail.llm.additive_model import AdditiveModel
from pricetrail.llm.chat import format_chats
from pricetrail.llm.decontamination import find_contamination
from pricetrail.llm.embedding_dedup import embedding_groups
from pricetrail.llm.language import identify_languages, train_language_filters
from pricetrail.llm.packing import pack_documents
from pricetrail.llm.quality import score_quality, train_quality_model
from pricetrail.llm.simhash import simhash_groups
from pricetrail.llm.warc import describe_records, read_warc, write_warc
from pricetrail.sources.workspace import create_workspace

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``conversations`` or ``pages`` table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """Return the path to the production tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _is_quality_holdout() -> Column:
    return _in_fold(2, 4)


def _is_language_holdout() -> Column:
    return _in_fold(0, 5)


def labelled_quality_model(spark: SparkSession, folder: str) -> AdditiveModel:
    """Train the quality model on the labelled documents in ``folder``, holding out 25% for evaluation."""
    documents_df, labels_df = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    return train_quality_model(documents_df, labels_df.filter(~_is_quality_holdout()))


def _span_report(findings_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return each document's span count per base kind, a digest of those spans, and all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return findings_df.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks_df = pack_documents(
        read_corpus_table(spark, sf_dir, "documents"), tokenizer_file(), END_OF_DOCUMENT
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    documents_df, benchmark_df = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents_df, benchmark_df)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII spans, sorted by kind and then by position."""
    findings_df = pii.find_pii(read_corpus_table(spark, sf_dir, "documents"))
    kinds = lit([*pii.BASE_KINDS, *pii.ADDED_KINDS])
    ranked = transform(
        "spans",
        lambda span: struct(array_position(kinds, span["kind"]), span.alias("span")),
    )
    return _span_report(
        findings_df.withColumn("spans", sort_array(ranked)["span"]), pii.BASE_KINDS
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's neighbour count (cosine similarity >= 0.9), group, and whether it represents the group."""
    return embedding_groups(read_corpus_table(spark, sf_dir, "embeddings"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether it was held out from training."""
    scored_df = score_quality(
        read_corpus_table(spark, sf_dir, "documents"),
        labelled_quality_model(spark, sf_dir),
    )
    return scored_df.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation as ChatML, with message offsets and the edits that repaired its role sequence."""
    return format_chats(read_corpus_table(spark, sf_dir, "conversations"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    documents_df = read_corpus_table(spark, sf_dir, "documents")
    predictions_df = identify_languages(
        documents_df,
        train_language_filters(documents_df.filter(~_is_language_holdout())),
    )
    return predictions_df.select(
        "doc_id", _is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def leaked_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's credential spans, sorted by position and then by kind."""
    findings_df = secret_scan.find_secrets(
        read_corpus_table(spark, sf_dir, "documents")
    )
    return _span_report(findings_df, secret_scan.BASE_KINDS)


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash of three-word shingles and its group at a maximum Hamming distance of 2."""
    groups_df = simhash_groups(read_corpus_table(spark, sf_dir, "documents"))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC files in a temporary workspace, read them back, and return the record metadata."""
    archive_dir = create_workspace(spark) / "archives"
    write_warc(read_corpus_table(spark, sf_dir, "pages"), archive_dir)
    records_df = describe_records(read_warc(archive_dir))
    return records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "damage",
    )
