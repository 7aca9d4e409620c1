"""Incrementally load a shared history from multiple collectors, each with its own raw folder and watermark."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricetrail.operators.facts import build_price_fact
from pricetrail.operators.joins import lookup_join
from pricetrail.operators.snapshots import (
    SNAPSHOT_KEY,
    bad_files,
    select_snapshot_files,
    parse_files,
    extract_feeds,
)
from pricetrail.schemas import DATE, DAY, HISTORY, LONG, TEXT, prepend_fields, record
from pricetrail.sources.batch_table import BatchTable
from pricetrail.sources.files import with_bodies
from pricetrail.sources.storage import Location
from pricetrail.sources.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)


class CollectorReport(NamedTuple):
    """Counts from a refresh. The invalid files are listed in :func:`invalid_files_table`."""

    rows_written: int
    bad_files: int


def invalid_files_table(audit_dir: Location) -> BatchTable:
    """Return the audit table of files that caused their collector to fail, with one batch per refresh."""
    return BatchTable(
        audit_dir / "bad_files", record(feed_id=LONG, object_key=TEXT, file_state=TEXT)
    )


def collector_history_table(location: Location) -> BatchTable:
    """Return the shared history. A refresh is one batch, so a crash cannot advance a watermark past missing rows."""
    return BatchTable(location, prepend_fields(HISTORY, feed_id=LONG), [DAY])


def _watermarks_table(history: BatchTable) -> BatchTable:
    """Return the watermark table, where batch n holds each collector's watermark as of history batch n."""
    return BatchTable(history.location / "_marks", record(feed_id=LONG, mark=DATE))


def get_collector_watermarks(history: BatchTable) -> DataFrame:
    """Update and return each collector's watermark (latest day), scanning only batches since the last update."""
    watermarks = _watermarks_table(history)
    next_watermark_batch = watermarks.next_batch_id()
    next_history_batch = history.next_batch_id()
    if next_watermark_batch < next_history_batch:
        candidates_df = watermarks.read_batch(next_watermark_batch - 1).union(
            history.read(next_watermark_batch).select(*SNAPSHOT_KEY)
        )
        watermarks.append(
            candidates_df.groupBy("feed_id").agg(F.max("mark").alias("mark")),
            next_history_batch - 1,
        )
    return watermarks.read_batch(next_history_batch - 1)


def refresh_collectors(
    objects_df: DataFrame, history: BatchTable, audit_dir: Location
) -> CollectorReport:
    """Append each collector's snapshots after its watermark, unless any has a missing or invalid file.

    Skipping only the invalid day would permanently advance the watermark past it, so the whole collector is
    skipped until its files are repaired. Other collectors are unaffected.

    ``objects_df`` is a table of files or a file listing. Pending snapshots are identified from paths alone,
    and only their bodies are read, once each.
    """
    files_df = select_snapshot_files(objects_df)
    with_watermarks_df = lookup_join(
        files_df.select(*SNAPSHOT_KEY), get_collector_watermarks(history), ["feed_id"]
    )
    pending_df, metrics = materialize_with_metrics(
        with_watermarks_df.filter(col("mark").isNull() | (col(DAY) > col("mark"))),
        first_day=F.min(DAY).cast("string"),
    )
    if not metrics.row_count:
        return CollectorReport(0, 0)
    # Object keys start with the date, so this filter lets a table scan skip older files.
    recent_files_df = files_df.filter(col("object_key") >= metrics.first_day)
    parsed_df = materialize(
        parse_files(
            with_bodies(recent_files_df.join(pending_df, SNAPSHOT_KEY, "left_semi"))
        )
    )

    invalid_files = invalid_files_table(audit_dir)
    batch_id = invalid_files.next_batch_id()
    invalid_count = invalid_files.append(bad_files(parsed_df), batch_id)
    valid_df = lookup_join(
        parsed_df,
        invalid_files.read_batch(batch_id).select("feed_id"),
        ["feed_id"],
        "left_anti",
    )
    report = CollectorReport(
        history.append(build_price_fact(extract_feeds(valid_df), ["feed_id"])),
        invalid_count,
    )
    log.info("wrote %d rows; %d bad files held their collectors back", *report)
    return report
