"""Health checks for the price API: failed requests, missing games and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    every,
    explode,
    inline,
    lit,
    split,
    struct,
    when,
)

from pricetrail.functions import json_text
from pricetrail.operators.ranking import exact_percentile
from pricetrail.operators.responses import (
    REQUEST_KEY,
    is_successful_response,
    extract_query_parameter,
)
from pricetrail.operators.snapshots import select_snapshot_files
from pricetrail.schemas import DAY
from pricetrail.sources.workspace import materialize


def summarize_request_health(responses: DataFrame) -> DataFrame:
    """Summarize attempts, retries, failures and exact p95 latency per day and endpoint."""
    group_columns = [DAY, "endpoint"]
    attempts = col("attempts")
    successful_attempts = col("good_attempts")
    requests = responses.groupBy(*REQUEST_KEY).agg(
        count("*").alias("attempts"),
        F.sum(is_successful_response().cast("int")).alias("good_attempts"),
    )
    counts = requests.groupBy(*group_columns).agg(
        F.sum(attempts).alias("attempts"),
        F.sum(attempts - successful_attempts).alias("bad_attempts"),
        count("*").alias("requests"),
        count_if(attempts > 1).alias("retried_requests"),
        count_if(successful_attempts == 0).alias("failed_requests"),
    )
    return counts.join(
        exact_percentile(responses, group_columns, "elapsed_ms", 95, "p95_elapsed_ms"),
        group_columns,
        "left",
    )


def find_game_lookup_gaps(responses: DataFrame) -> DataFrame:
    """Find game IDs that a run requested but never received: ``omitted`` from a response, or ``request_failed``."""
    lookups = responses.filter(col("endpoint") == "games").withColumn(
        "good", is_successful_response()
    )
    requested_ids = array_distinct(
        array_remove(split(extract_query_parameter("ids"), ","), "")
    )
    response_body = when(col("good"), col("body")).otherwise("[]")
    returned_ids = json_text.record_id(
        json_text.decode_records(response_body, "games"), "games"
    )

    def tag_ids(ids: Column, from_request: bool) -> Column:
        return struct(ids.alias("ids"), lit(from_request).alias("asked"))

    from_request = col("asked")
    return (
        lookups.select(
            "feed_id",
            "run_id",
            "good",
            inline(array(tag_ids(requested_ids, True), tag_ids(returned_ids, False))),
        )
        .withColumn("game_id", explode("ids"))
        .groupBy("feed_id", "run_id", "game_id")
        .agg(
            count("*").alias("attempts"),
            when(bool_or("good"), "omitted")
            .otherwise("request_failed")
            .alias("reason"),
            every(from_request).alias("never_delivered"),
        )
        .filter("never_delivered")
        .drop("never_delivered")
    )


def profile_schema_drift(raw_files: DataFrame) -> DataFrame:
    """Return the record count, feed count and date range of each top-level field and JSON type in valid raw files.

    A field whose ``record_count`` is below ``entity_records`` has been added, been removed or changed type.
    """
    snapshot_files = select_snapshot_files(raw_files).filter(col("entity").isNotNull())
    body = col("body")
    shapes = materialize(
        snapshot_files.withColumn(
            "shape",
            explode(
                when(json_text.is_record_array(body), json_text.record_shapes(body))
            ),
        )
        .groupBy("entity", "feed_id", "shape")
        .agg(
            count("*").alias("records"),
            F.min(DAY).alias("first_date"),
            F.max(DAY).alias("last_date"),
        )
    )
    group_columns = ["entity", "field_name", "json_type"]
    field_stats = (
        shapes.select("*", inline(json_text.field_types(col("shape"))))
        .groupBy(*group_columns)
        .agg(
            F.sum("records").alias("record_count"),
            count_distinct("feed_id").alias("feed_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    per_entity = shapes.groupBy("entity").agg(F.sum("records").alias("entity_records"))
    return field_stats.join(broadcast(per_entity), "entity").select(
        *group_columns,
        "record_count",
        "entity_records",
        "feed_count",
        "first_date",
        "last_date"
    )
