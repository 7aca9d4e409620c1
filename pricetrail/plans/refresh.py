"""Incrementally update the history from the landed feeds. Each job reads and writes only the affected days."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pricetrail.operators.days import distinct_days, count_rows_per_day
from pricetrail.operators.facts import build_price_fact
from pricetrail.sources.feeds import FeedSource
from pricetrail.sources.history import History

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshReport:
    """The high-water mark before a run, and the days and number of rows written."""

    mark: date
    days: list[date]
    rows_written: int

    def counts(self) -> dict[str, int]:
        return {"days_written": len(self.days), "rows_written": self.rows_written}


class RebuiltDay(NamedTuple):
    """Row counts for a day partition before and after it was overwritten."""

    rows_removed: int
    rows_written: int


def _transform(source: FeedSource, history: History, days: list[date]) -> int:
    rows_written = (
        history.write_days(build_price_fact(source.read(days)), days) if days else 0
    )
    log.info("wrote %d rows for %d days", rows_written, len(days))
    return rows_written


def refresh_history(source: FeedSource, history: History) -> RefreshReport:
    """Load the landed days after the high-water mark, and reprocess any left unfinished by an interrupted run.

    Late-arriving days at or before the mark are skipped; use :func:`backfill_history` to load them.
    """
    watermark = history.high_water_mark()
    unfinished_days = history.unfinished_days()
    landed_days = source.days()
    days = [day for day in landed_days if day > watermark or day in unfinished_days]
    if late_days := sorted(set(landed_days).difference(days, history.days())):
        log.warning(
            "landed behind the mark %s and left for a backfill: %s",
            watermark,
            ", ".join(map(str, late_days)),
        )
    return RefreshReport(watermark, days, _transform(source, history, days))


def backfill_history(source: FeedSource, history: History) -> RefreshReport:
    """Load every landed day that is missing or unfinished in the history, regardless of the high-water mark."""
    watermark = history.high_water_mark()
    days = sorted(set(source.days()).difference(history.finished_days()))
    return RefreshReport(watermark, days, _transform(source, history, days))


def rebuild_days(
    source: FeedSource, history: History, days: Collection[date] | None = None
) -> dict[date, RebuiltDay]:
    """Overwrite history partitions from the current source data, by default for every day present in both.

    Days missing from the history are not added. A partition is left intact if its source has no deals.
    """
    common_days = set(history.days()).intersection(source.days())
    if days is not None:
        common_days.intersection_update(days)
    days_to_rebuild = (
        distinct_days(source.read(common_days).deals) if common_days else []
    )
    counts_before = count_rows_per_day(history.read(days_to_rebuild))
    _transform(source, history, days_to_rebuild)
    counts_after = count_rows_per_day(history.read(days_to_rebuild))
    rebuilt_days = {
        day: RebuiltDay(counts_before.get(day, 0), counts_after[day])
        for day in days_to_rebuild
    }
    for day, counts in rebuilt_days.items():
        log.info("rebuilt %s: removed %d rows, wrote %d", day, *counts)
    return rebuilt_days
