"""Load typed master rows into the warehouse, which has one row per deal and day."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length, when

from pricetrail.errors import KeyViolationError
from pricetrail.operators import keys
from pricetrail.operators.days import (
    day_numbers_to_dates,
    collect_day_numbers,
    distinct_days,
    is_in_days,
    filter_by_days,
)
from pricetrail.operators.joins import broadcast_if_small
from pricetrail.schemas import (
    COLUMNS,
    DAY,
    KEY,
    TEXT,
    WAREHOUSE,
    prepend_fields,
    record,
)
from pricetrail.sources.batch_table import BatchTable
from pricetrail.sources.storage import Location
from pricetrail.sources.warehouse import Warehouse
from pricetrail.sources.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

_CHANGE_KINDS = ("inserted", "updated", "unchanged")
_ROW_OVERHEAD_BYTES = 24


@dataclass(frozen=True)
class LoadReport:
    """Metrics for an insert-only warehouse load.

    ``existing_keys`` counts the keys already in the warehouse for the days of the incoming rows.
    ``rows_per_file`` has a ``file_path`` and ``rows_loaded`` for each file that contributed rows.
    ``damaged_records`` counts corrupt records when the input came from CSV files.
    """

    existing_keys: int
    rows_loaded: int
    rows_set_aside: int
    rows_per_file: DataFrame
    damaged_records: int | None = None

    def counts(self) -> dict[str, int]:
        return {
            name: value for name, value in vars(self).items() if isinstance(value, int)
        }


@dataclass(frozen=True)
class MergeReport:
    """Metrics for a warehouse upsert.

    ``changes`` holds the rows inserted or updated for ``days``, with ``change_kind`` and ``previous_sale_price``.
    """

    inserted: int
    updated: int
    unchanged: int
    changes: DataFrame
    days: list[date]

    def counts(self) -> dict[str, int]:
        return {name: getattr(self, name) for name in _CHANGE_KINDS}


class _LoadPlan(NamedTuple):
    """Incoming keys by category, materialized so that later warehouse writes do not affect them."""

    stored_count: int
    new: DataFrame
    new_count: int
    new_days: list[date]
    violating: DataFrame
    violating_count: int
    violating_days: list[date]
    repeated: DataFrame
    repeated_and_new: DataFrame
    repeated_or_stored: DataFrame


def _plan_load(
    incoming_df: DataFrame, existing_df: DataFrame, scratch: Location | None
) -> _LoadPlan:
    """Classify incoming keys using only the key columns.

    Small lookup sets are broadcast, so joining them to the full rows needs no shuffle.
    """
    is_duplicate = col("copies") > 1
    is_new = keys.has_key() & ~col("stored")
    is_violation = is_duplicate | ~keys.has_key()
    lookup_filters = {
        "repeated": is_duplicate,
        "repeated_and_new": is_duplicate & is_new,
        "repeated_or_stored": is_duplicate | ~is_new,
    }
    key_bytes = octet_length("deal_id") + _ROW_OVERHEAD_BYTES
    observation = Observation()
    key_stats, metrics = materialize_with_metrics(
        keys.compute_key_stats(incoming_df, existing_df)
        .observe(observation, count_if("stored").alias("keys"))
        .filter("copies > 0"),
        scratch,
        new_count=count_if(is_new),
        new_days=collect_day_numbers(is_new),
        violating_count=count_if(is_violation),
        violating_days=collect_day_numbers(is_violation),
        **{
            name: F.sum(when(condition, key_bytes))
            for name, condition in lookup_filters.items()
        },
    )
    return _LoadPlan(
        stored_count=observation.get["keys"],
        new=key_stats.filter(is_new),
        new_count=metrics.new_count,
        new_days=day_numbers_to_dates(metrics.new_days),
        violating=key_stats.filter(is_violation),
        violating_count=metrics.violating_count,
        violating_days=day_numbers_to_dates(metrics.violating_days),
        **{
            name: broadcast_if_small(
                key_stats.filter(lookup_filters[name]).select(KEY), metrics[name]
            )
            for name in lookup_filters
        },
    )


def key_violations(audit: Location) -> BatchTable:
    """Return the audit table for rows with a null key and all rows that share a duplicate key."""
    return BatchTable(
        audit / "key_violations",
        prepend_fields(record(WAREHOUSE, violation=TEXT), file_path=TEXT),
    )


def load_warehouse(
    master: DataFrame,
    warehouse: Warehouse,
    audit: Location,
    *,
    days: Collection[date] | None = None,
    strict: bool = False,
    batch_id: int | None = None,
    scratch: Location | None = None,
) -> LoadReport:
    """Insert rows whose keys are not yet in the warehouse. Existing rows are never updated.

    Deduplication keeps the lowest-sorting row from the first file by path. This is deterministic and existing
    keys are reread on every run, so the load is idempotent and a rerun completes an interrupted load.
    Rows with null or duplicate keys go to :func:`key_violations`; a ``strict`` load instead raises
    ``KeyViolationError`` before writing anything. Pass the input's ``days``, if known, to avoid a scan.
    """
    incoming_df = keys.conform_to_warehouse(master)
    existing_df = warehouse.read(distinct_days(incoming_df) if days is None else days)
    plan = _plan_load(incoming_df, existing_df, scratch)
    if strict and (violation := plan.violating.first()):
        raise KeyViolationError(
            f"{violation.copies} rows have the key ({violation.deal_id!r}, {violation[DAY]}), see {violation.file_path}"
        )

    warehouse.create()
    violations_table = key_violations(audit)
    batch_id = violations_table.next_batch_id() if batch_id is None else batch_id
    violations_df = keys.find_key_violations(
        incoming_df.filter(col(DAY).isNull() | is_in_days(plan.violating_days)),
        plan.repeated,
    )
    violation_count = (
        violations_table.append(violations_df, batch_id) if plan.violating_count else 0
    )
    rows_per_file = plan.new.groupBy("file_path").agg(count("*").alias("rows_loaded"))
    report = LoadReport(
        plan.stored_count, plan.new_count, violation_count, rows_per_file
    )

    if report.rows_loaded:
        unique_df = keys.exclude_keys(
            filter_by_days(incoming_df, plan.new_days), plan.repeated_or_stored
        )
        # Only the rows just written to the audit table need deduplication.
        deduplicated_df = keys.deduplicate_by_key(
            violations_table.read_batch(batch_id)
        ).join(plan.repeated_and_new, KEY, "left_semi")
        warehouse.insert(
            unique_df.unionByName(deduplicated_df).select(*COLUMNS), plan.new_days
        )
    log.info("loaded: %s", report.counts())
    return report


def merge_corrections(master: DataFrame, warehouse: Warehouse) -> MergeReport:
    """Upsert new and changed rows, deduplicating the same way as :func:`load_warehouse`.

    This applies corrections that an insert-only load would ignore. No rows are deleted.
    """
    warehouse.create()
    deduplicated_df = keys.deduplicate_by_key(keys.conform_to_warehouse(master)).select(
        *COLUMNS
    )
    change_kind = col("change_kind")
    is_changed = change_kind != "unchanged"
    comparison_df, metrics = materialize_with_metrics(
        keys.compare_with_stored(
            deduplicated_df, warehouse.read(distinct_days(master))
        ),
        days=collect_day_numbers(is_changed),
        **{name: count_if(change_kind == name) for name in _CHANGE_KINDS},
    )
    changes = comparison_df.filter(is_changed)
    days = day_numbers_to_dates(metrics.days)
    if days:
        warehouse.upsert(changes.select(*COLUMNS), days)
    report = MergeReport(
        metrics.inserted, metrics.updated, metrics.unchanged, changes, days
    )
    log.info("merged: %s", report.counts())
    return report
