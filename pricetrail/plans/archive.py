"""Load master CSV files and quarantine their corrupt records.

``records_df`` is the output of :func:`pricetrail.operators.master.validate_csv_records`.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pricetrail.functions.csv_text import DOUBLED_QUOTES, Dialect
from pricetrail.operators.master import cast_master
from pricetrail.plans.load import LoadReport, load_warehouse
from pricetrail.schemas import DAY, HISTORY, LONG, TEXT, prepend_fields, record
from pricetrail.sources.batch_table import BatchTable
from pricetrail.sources.csv_files import read_csv_files
from pricetrail.sources.storage import Location, find_latest_version
from pricetrail.sources.warehouse import Warehouse
from pricetrail.sources.workspace import materialize

CORRUPT_RECORD_SCHEMA = record(file_path=TEXT, record_no=LONG, reason=TEXT, record=TEXT)


def damaged_records(audit_dir: Location) -> BatchTable:
    """Return the audit table of corrupt records and their raw text. ``record_no`` 0 denotes an entire file."""
    return BatchTable(audit_dir / "damaged_records", CORRUPT_RECORD_SCHEMA)


def loaded_files_table(audit_dir: Location) -> BatchTable:
    """Return the audit table of row counts loaded into the warehouse per archived file."""
    return BatchTable(
        audit_dir / "loaded_files", record(file_path=TEXT, rows_loaded=LONG)
    )


def archive_history_table(location: Location) -> BatchTable:
    """Return the table of imported history rows and their source file paths."""
    return BatchTable(location, prepend_fields(HISTORY, file_path=TEXT), [DAY])


def quarantine_corrupt_records(
    records_df: DataFrame, audit_dir: Location
) -> tuple[DataFrame, int]:
    """Write corrupt records to the audit table and return the typed valid rows and the corrupt record count.

    Both results are read from a materialized scratch table, so the files are parsed only once.
    """
    audit_cols = CORRUPT_RECORD_SCHEMA.fieldNames()
    records_df = materialize(cast_master(records_df, audit_cols))
    corrupt_count = damaged_records(audit_dir).append(
        records_df.filter(col("reason").isNotNull()).select(*audit_cols)
    )
    return (
        records_df.filter(col("reason").isNull()).select(
            "file_path", *HISTORY.fieldNames()
        ),
        corrupt_count,
    )


def import_archive(
    records_df: DataFrame, history: BatchTable, audit_dir: Location
) -> int:
    """Append an archive's valid records to a typed history without deduplicating, and return the row count."""
    return history.append(quarantine_corrupt_records(records_df, audit_dir)[0])


def load_archive(
    records_df: DataFrame,
    warehouse: Warehouse,
    audit_dir: Location,
    *,
    strict: bool = False
) -> LoadReport:
    """Load an archive's valid records into the warehouse, taking each key from the first file that contains it."""
    valid_df, corrupt_count = quarantine_corrupt_records(records_df, audit_dir)
    report = load_warehouse(valid_df, warehouse, audit_dir, strict=strict)
    loaded_files_table(audit_dir).append(report.rows_per_file)
    return replace(report, damaged_records=corrupt_count)


def load_master(
    master: Location,
    warehouse: Warehouse,
    audit_dir: Location,
    dialect: Dialect = DOUBLED_QUOTES,
    *,
    strict: bool = False
) -> LoadReport:
    """Insert rows with new keys from a published master. A folder of part files is treated as a single file."""
    records_df = read_csv_files(find_latest_version(master) or master, dialect)
    valid_df, corrupt_count = quarantine_corrupt_records(records_df, audit_dir)
    report = load_warehouse(
        valid_df.withColumn("file_path", lit(master.uri)),
        warehouse,
        audit_dir,
        strict=strict,
    )
    return replace(report, damaged_records=corrupt_count)
