"""The interface through which the history jobs read raw feeds."""

from collections.abc import Collection
from datetime import date
from typing import Protocol

from pricetrail.operators.days import distinct_days, filter_by_days
from pricetrail.operators.facts import Feeds


class FeedSource(Protocol):
    """A source of raw deals, games and stores that can be read by day."""

    def days(self) -> list[date]:
        """Return the landed days in ascending order."""

    def read(self, days: Collection[date]) -> Feeds:
        """Read the records for ``days``. Raise if a day is only partially landed."""


class FeedTables:
    """A feed source backed by existing tables. A day counts as landed if it has deals."""

    def __init__(self, feeds: Feeds):
        self._feeds = feeds

    def days(self) -> list[date]:
        return distinct_days(self._feeds.deals)

    def read(self, days: Collection[date]) -> Feeds:
        return Feeds(*(filter_by_days(feed, days) for feed in self._feeds))
