"""Import an existing CSV master, and keep one up to date for downstream CSV consumers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricetrail.errors import StorageError
from pricetrail.functions.conversions import to_date
from pricetrail.operators.days import distinct_days, exclude_days, high_water_mark
from pricetrail.operators.facts import build_price_fact
from pricetrail.operators.master import append_rows, stringify, cast_master
from pricetrail.plans.refresh import RefreshReport
from pricetrail.schemas import DAY
from pricetrail.sources.feeds import FeedSource
from pricetrail.sources.history import History
from pricetrail.sources.master_csv import read_master, write_master
from pricetrail.sources.storage import Location, find_latest_version
from pricetrail.sources.workspace import materialize_with_metrics


def get_master_watermark(master: DataFrame) -> DataFrame:
    """Return the master's high-water mark as a single-row DataFrame, ignoring invalid date strings."""
    return high_water_mark(master.select(to_date(col(DAY)).alias(DAY)))


def extend_master(master: DataFrame, source: FeedSource) -> DataFrame:
    """Return the master's rows unchanged, plus the facts for landed days after its watermark as strings."""
    existing_df = master.drop("file_path")
    watermark = get_master_watermark(master).first()[0]
    days = [day for day in source.days() if day > watermark]
    return (
        append_rows(existing_df, stringify(build_price_fact(source.read(days))))
        if days
        else existing_df
    )


def refresh_master(source: FeedSource, target: Location) -> RefreshReport:
    """Append the landed days after the master's watermark and republish it, preserving existing records.

    An existing master is not rewritten if there are no new days. The output is a single file unless the
    previous version was a folder of part files.
    """
    master = read_master(target)
    latest_version = find_latest_version(target)
    watermark = get_master_watermark(master).first()[0]
    days = [day for day in source.days() if day > watermark]
    if latest_version and not days:
        return RefreshReport(watermark, days, 0)
    new_df, metrics = materialize_with_metrics(
        stringify(build_price_fact(source.read(days)))
    )
    is_multipart = latest_version and latest_version.is_folder()
    write_master(
        append_rows(master.drop("file_path"), new_df),
        target,
        single_file=not is_multipart,
    )
    return RefreshReport(watermark, days, metrics.row_count)


def import_master(master: DataFrame, history: History) -> int:
    """Cast the master's rows, overwrite the matching history partitions and return the row count."""
    typed_df = cast_master(master, keep=())
    return history.write_days(typed_df, distinct_days(typed_df))


def export_history(
    history: History, target: Location, *, single_file: bool = False
) -> None:
    """Publish the history as the master, excluding unfinished days.

    If there are no finished days, raise ``StorageError`` rather than overwrite the master.
    """
    if not history.finished_days():
        raise StorageError(f"{history.location.uri} has no day to publish")
    write_master(
        stringify(exclude_days(history.read(), history.unfinished_days())),
        target,
        single_file=single_file,
    )
