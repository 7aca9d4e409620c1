"""Discovery, validation and parsing of raw snapshot files.

``objects_df`` has one row per file: the collector's ``feed_id``, the ``object_key`` within that collector's
folder, and the ``body``. A snapshot is a collector subfolder whose name is a valid date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    forall,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from pricetrail.functions import json_text
from pricetrail.functions.object_keys import feed_entity, folder_date, snapshot_path
from pricetrail.operators.facts import Feeds
from pricetrail.schemas import DAY, ENTITIES

SNAPSHOT_KEY = ["feed_id", DAY]


def select_snapshot_files(objects_df: DataFrame) -> DataFrame:
    """Return files in snapshot folders, adding ``snapshot_date`` and ``entity`` (null for unrecognized files)."""
    object_key = col("object_key")
    return objects_df.withColumns(
        {DAY: folder_date(object_key), "entity": feed_entity(object_key)}
    ).filter(col(DAY).isNotNull())


def get_landed_snapshots(objects_df: DataFrame) -> DataFrame:
    """Return one row per snapshot, regardless of which files it contains. File bodies are not read."""
    return select_snapshot_files(objects_df).select(*SNAPSHOT_KEY).distinct()


def get_pending_snapshots(objects_df: DataFrame, watermark_df: DataFrame) -> DataFrame:
    """Return snapshots after the one-row ``watermark_df``, numbered per collector and labelled with its latest day."""
    snapshots_df = get_landed_snapshots(objects_df).withColumn(
        "high_water_mark", watermark_df.scalar()
    )
    feed_window = Window.partitionBy("feed_id")
    return snapshots_df.filter(col(DAY) > col("high_water_mark")).withColumns(
        {
            "run_order": row_number().over(feed_window.orderBy(DAY)),
            "run_label": F.max(DAY).over(feed_window),
        }
    )


def validate_files(objects_df: DataFrame) -> DataFrame:
    """Return snapshot files with a ``verdict`` struct of ``state`` and ``record_count`` (null for invalid files)."""
    body = col("body")
    record_count = col("record_count")
    with_counts_df = select_snapshot_files(objects_df).withColumn(
        "record_count", when(col("entity").isNotNull(), json_text.record_count(body))
    )
    state = (
        when(record_count > 0, "ok")
        .when(record_count == 0, "empty")
        .when(json_text.is_json(body), "not_records")
        .otherwise("corrupt")
    )
    return with_counts_df.withColumn(
        "verdict", struct(state.alias("state"), record_count)
    ).drop("record_count")


def validate_snapshots(validated_df: DataFrame) -> DataFrame:
    """Report the state of each snapshot's three files and whether all of them can be transformed.

    Takes the output of :func:`validate_files`. ``file_state`` is ok, empty, not_records (JSON, but not an
    array of objects), corrupt or missing. Only the validation results are shuffled.
    """
    snapshots_df = validated_df.groupBy(*SNAPSHOT_KEY).agg(
        *[
            F.max(when(col("entity") == entity, col("verdict"))).alias(entity)
            for entity in ENTITIES
        ]
    )

    def build_file_status(entity: str) -> Column:
        return struct(
            lit(entity).alias("entity"),
            coalesce(f"{entity}.state", lit("missing")).alias("file_state"),
            col(f"{entity}.record_count").cast("long").alias("record_count"),
        )

    is_usable = forall("files.record_count", isnotnull)
    file_statuses_df = snapshots_df.select(
        *SNAPSHOT_KEY, array(*map(build_file_status, ENTITIES)).alias("files")
    )
    return file_statuses_df.select(
        *SNAPSHOT_KEY, inline("files"), is_usable.alias("snapshot_usable")
    )


def bad_files(validated_df: DataFrame) -> DataFrame:
    """Return the ``feed_id``, ``object_key`` and ``file_state`` of files that are missing or failed validation."""
    return (
        validate_snapshots(validated_df)
        .filter(col("record_count").isNull())
        .select(
            "feed_id",
            snapshot_path(col(DAY), col("entity")).alias("object_key"),
            "file_state",
        )
    )


def _records(entity: str) -> Column:
    is_valid = (col("entity") == entity) & col("verdict.record_count").isNotNull()
    return when(is_valid, json_text.decode_records(col("body"), entity))


def parse_valid_records(objects_df: DataFrame, entity: str) -> DataFrame:
    """Parse one feed's valid files into records, each with its ``feed_id`` and ``snapshot_date``."""
    validated_df = validate_files(
        objects_df.filter(col("object_key").endswith(f"/{entity}.json"))
    )
    return validated_df.select(*SNAPSHOT_KEY, inline(_records(entity)))


def parse_files(objects_df: DataFrame) -> DataFrame:
    """Validate and parse files into one records column per feed. Materializing the result avoids rereading bodies."""
    record_cols = [_records(entity).alias(entity) for entity in ENTITIES]
    return validate_files(objects_df).select(
        *SNAPSHOT_KEY, "entity", "verdict", *record_cols
    )


def extract_feeds(parsed_df: DataFrame) -> Feeds:
    """Explode :func:`parse_files` output into one DataFrame per feed, keeping ``feed_id`` and ``snapshot_date``."""
    return Feeds(
        *(parsed_df.select(*SNAPSHOT_KEY, inline(entity)) for entity in ENTITIES)
    )
