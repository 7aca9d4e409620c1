"""A write-ahead log that tracks whether multi-partition writes completed."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pricetrail.sources.day_table import parse_day
from pricetrail.sources.storage import Location, generate_unique_name


class WriteAheadLog:
    """Logs the days of each write under ``open`` before it starts, and moves the entry to ``done`` on success."""

    def __init__(self, location: Location):
        self._open = location / "open"
        self._done = location / "done"

    @staticmethod
    def _days_in(log_dir: Location, write_ids: Collection[str]) -> set[date]:
        lines = (
            line
            for write_id in write_ids
            for line in (log_dir / write_id).read_text().split()
        )
        return {day for day in map(parse_day, lines) if day}

    def _begin(self, days: Collection[date]) -> None:
        (self._open / generate_unique_name()).write_text(
            "".join(f"{day}\n" for day in sorted(days))
        )

    def unfinished_days(self) -> set[date]:
        """Return the days of writes that started but did not complete."""
        return self._days_in(self._open, self._open.names())

    def finished_writes(self) -> list[str]:
        """Return the IDs of completed writes. Consumers can track these to detect new writes."""
        return self._done.names()

    def days_written_by(self, write_ids: Collection[str]) -> set[date]:
        """Return the days covered by the given completed writes."""
        return self._days_in(self._done, write_ids)

    @contextmanager
    def writing(self, days: Collection[date]) -> Iterator[None]:
        """Mark ``days`` as pending until the block succeeds, which also clears them from earlier incomplete writes."""
        self._begin(days)
        yield
        for write_id in self._open.names():
            logged_days = self._days_in(self._open, [write_id])
            pending_days = logged_days.difference(days)
            if logged_days and pending_days == logged_days:
                continue
            if pending_days:
                self._begin(pending_days)
            (self._open / write_id).rename(self._done / write_id)
