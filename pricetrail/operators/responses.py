"""Parsing and filtering of the collectors' price service response log, which has one row per request attempt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    isnotnull,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    shiftleft,
    when,
)

from pricetrail.functions import json_text
from pricetrail.operators.facts import clean_deals
from pricetrail.operators.joins import lookup_join
from pricetrail.schemas import DAY

LANDING_KEY = ["feed_id", DAY, "endpoint"]
FETCH_KEY = [*LANDING_KEY, "run_id"]
REQUEST_KEY = [*FETCH_KEY, "params"]


def is_successful_response() -> Column:
    """Check for HTTP 200 and an array of records in the body, since the service also returns errors with HTTP 200."""
    return col("http_status").eqNullSafe(200) & json_text.is_record_array(col("body"))


def extract_query_parameter(name: str, pattern: str = "[^&]*+") -> Column:
    """Extract a query parameter from ``params``, or an empty string if it is missing or does not match ``pattern``."""
    return regexp_extract("params", rf"(?:^|&){name}=({pattern})(?:&|\z)", 1)


def get_latest_complete_responses(responses_df: DataFrame) -> DataFrame:
    """Return the responses from the latest complete run for each collector, day and endpoint.

    A run's fetch is complete if every request has a successful response; the latest one per request is kept.
    Responses are selected by ID, and their bodies are joined back afterwards.
    """
    requests_df = responses_df.groupBy(*REQUEST_KEY).agg(
        F.max(when(is_successful_response(), col("response_id"))).alias("response_id")
    )
    fetches_df = requests_df.groupBy(*FETCH_KEY).agg(
        every(col("response_id").isNotNull()).alias("complete")
    )
    latest_runs_df = (
        fetches_df.filter("complete")
        .groupBy(*LANDING_KEY)
        .agg(F.max("run_id").alias("latest_run"))
    )
    # Leave run IDs out of the join keys so both sides can reuse the shuffle that follows parsing.
    response_ids_df = lookup_join(
        requests_df, latest_runs_df, LANDING_KEY, "inner"
    ).select(
        when(col("run_id") == col("latest_run"), col("response_id")).alias(
            "response_id"
        )
    )
    return responses_df.join(response_ids_df, "response_id", "left_semi")


def parse_deal_pages(responses_df: DataFrame) -> DataFrame:
    """Parse fetched pages into typed deals, flagging repeat occurrences within a run as ``seen_before``.

    The listing is reordered during pagination, so a deal can reappear on a later page.
    """
    run_key = ["feed_id", "run_id"]
    pages_df = (
        responses_df.withColumn(
            "page_number",
            extract_query_parameter("pageNumber", r"\d{1,9}").try_cast("int"),
        )
        .filter((col("endpoint") == "deals") & col("page_number").isNotNull())
        .withColumn("answer_id", when(is_successful_response(), col("response_id")))
        .groupBy(*run_key, "page_number")
        .agg(max_by("body", "answer_id").alias("body"))
    )
    record_key = [*run_key, "page_number", "record_no"]
    exploded_records = posexplode(json_text.decode_records(col("body"), "deals")).alias(
        "record_no", "record"
    )
    deals_df = clean_deals(
        pages_df.select(*run_key, "page_number", exploded_records).select(
            *record_key, "record.*"
        ),
        record_key,
    )

    position = shiftleft(col("page_number").cast("long"), 32) + col("record_no")
    duplicates_df = (
        deals_df.filter(isnotnull("deal_id"))
        .groupBy(*run_key, "deal_id")
        .agg(F.min(position).alias("first_position"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    seen_before = coalesce(position > col("first_position"), lit(False))
    # A null-safe join adds no one-sided null filters, so both sides reuse the shuffle of the validated pages.
    return lookup_join(
        deals_df, duplicates_df, [*run_key, "deal_id"], match_nulls=True
    ).select(
        *record_key,
        "deal_id",
        "game_id",
        "store_id",
        "sale_price",
        "deal_score",
        seen_before.alias("seen_before"),
    )
