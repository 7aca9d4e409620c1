"""The typed price history table, with a write-ahead log to detect incomplete multi-day writes."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from pricetrail.operators.days import DEFAULT_HIGH_WATER_MARK
from pricetrail.schemas import HISTORY
from pricetrail.sources.day_table import DayTable
from pricetrail.sources.storage import Location
from pricetrail.sources.write_notes import WriteAheadLog


class History(DayTable):
    """The 17-column history table, partitioned by day.

    Spark commits a write partition by partition, so a crash can leave a later day committed and an earlier
    one missing or partially written. Days from an incomplete write therefore do not count as stored.
    """

    def __init__(self, location: Location):
        super().__init__(location, HISTORY)
        self.notes = WriteAheadLog(location / "_writes")

    def unfinished_days(self) -> set[date]:
        """Return the days that must be rewritten because their write did not complete."""
        return self.notes.unfinished_days()

    def finished_days(self) -> list[date]:
        """Return the fully written days in ascending order."""
        return sorted(set(self.days()) - self.unfinished_days())

    def high_water_mark(self) -> date:
        """Return the latest fully written day."""
        return max(self.finished_days(), default=DEFAULT_HIGH_WATER_MARK)

    def write_days(self, df: DataFrame, days: Collection[date]) -> int:
        """Overwrite ``days`` with ``df``, logging the start and end of the write. Return the number of rows written."""
        with self.notes.writing(days):
            return self.replace_days(df)
