"""The daily pipeline: ingest from the service into the lake, refresh the history or master, and load the warehouse."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql.functions import lit

from pricetrail.operators.days import exclude_days
from pricetrail.plans.archive import load_master
from pricetrail.plans.ingest import ingest_snapshots
from pricetrail.plans.load import LoadReport, load_warehouse
from pricetrail.plans.publish import export_history, refresh_master
from pricetrail.plans.refresh import RefreshReport, refresh_history
from pricetrail.sources.history import History
from pricetrail.sources.lake import Lake
from pricetrail.sources.service import PriceService
from pricetrail.sources.storage import Location
from pricetrail.sources.warehouse import Warehouse

_LOADED_WRITES = "loaded_writes"
_PUBLISHED_WRITES = "published_writes"


@dataclass(frozen=True)
class RunReport:
    """Results of each pipeline stage."""

    ingest: dict[str, int]
    refresh: RefreshReport
    load: LoadReport


def load_history(
    history: History,
    warehouse: Warehouse,
    audit_dir: Location,
    days: Collection[date] | None = None,
    *,
    strict: bool = False,
) -> LoadReport:
    """Load rows with new keys from the history's finished days, optionally restricted to ``days``.

    Keys are checked for every selected day. Full rows are read only for days with a new or invalid key.
    """
    finished_days = [
        day for day in history.finished_days() if days is None or day in days
    ]
    history_df = (
        exclude_days(history.read(), history.unfinished_days())
        if days is None
        else history.read(finished_days)
    )
    # Part file boundaries within a day are arbitrary, so treat the history as a single file.
    history_df = history_df.withColumn("file_path", lit(history.location.uri))
    return load_warehouse(
        history_df, warehouse, audit_dir, days=finished_days, strict=strict
    )


def _get_pending_writes(history: History, marker_dir: Location) -> set[str]:
    return set(history.notes.finished_writes()).difference(marker_dir.names())


def _mark_processed(write_ids: Collection[str], marker_dir: Location) -> None:
    for write_id in write_ids:
        (marker_dir / write_id).write_text("")


def load_new_writes(
    history: History, warehouse: Warehouse, audit_dir: Location
) -> LoadReport:
    """Run :func:`load_history` for days written since the last successful load, or for all days on the first run."""
    marker_dir = audit_dir / _LOADED_WRITES
    new_writes = _get_pending_writes(history, marker_dir)
    days = history.notes.days_written_by(new_writes) if marker_dir.exists() else None
    report = load_history(history, warehouse, audit_dir, days)
    _mark_processed(new_writes, marker_dir)
    return report


def publish_new_writes(
    history: History,
    master: Location,
    audit_dir: Location,
    *,
    single_file: bool = False,
) -> None:
    """Publish the history if the master is missing or there are new writes since the last successful publish."""
    marker_dir = audit_dir / _PUBLISHED_WRITES
    new_writes = _get_pending_writes(history, marker_dir)
    if history.finished_days() and (new_writes or not master.exists()):
        export_history(history, master, single_file=single_file)
        _mark_processed(new_writes, marker_dir)


def run_daily(
    service: PriceService,
    lake: Lake,
    history: History,
    warehouse: Warehouse,
    audit_dir: Location,
    days: Collection[date],
    pages: int = 1,
    master: Location | None = None,
    *,
    single_file: bool = False,
) -> RunReport:
    """Run the pipeline for the given days, stopping at the first failed stage.

    If ``master`` is given, the history is also published there whenever it has changed. Stages share state
    only through storage, so a run also completes any work left unfinished by an earlier run.
    """
    landed_counts = ingest_snapshots(service, lake, days, pages)
    refresh_report = refresh_history(lake, history)
    if master:
        publish_new_writes(history, master, audit_dir, single_file=single_file)
    return RunReport(
        landed_counts, refresh_report, load_new_writes(history, warehouse, audit_dir)
    )


def run_daily_via_master(
    service: PriceService,
    lake: Lake,
    master: Location,
    warehouse: Warehouse,
    audit_dir: Location,
    days: Collection[date],
    pages: int = 1,
) -> RunReport:
    """Run the pipeline like :func:`run_daily`, using the published master as the only history.

    The warehouse load reads the entire published file, so the cost of a run grows with the size of the master.
    """
    landed_counts = ingest_snapshots(service, lake, days, pages)
    refresh_report = refresh_master(lake, master)
    return RunReport(
        landed_counts, refresh_report, load_master(master, warehouse, audit_dir)
    )
