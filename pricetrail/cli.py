"""Run the daily job, or any stage of it. Locations are Hadoop URIs; counts are printed as one line of JSON."""

import json
import logging
import os
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from pricetrail.errors import PriceTrailError, StorageError
from pricetrail.functions.csv_text import BACKSLASH_ESCAPES, DOUBLED_QUOTES, Dialect
from pricetrail.operators.master import cast_master
from pricetrail.plans import (
    archive,
    collectors,
    daily_run,
    dashboard,
    ingest,
    load,
    publish,
    refresh,
    upkeep,
)
from pricetrail.queries.catalog import get_all_queries
from pricetrail.session import build_session
from pricetrail.sources.csv_files import read_csv_files, read_csv_strict
from pricetrail.sources.feeds import FeedSource
from pricetrail.sources.files import SnapshotFolders, read_collector_folders
from pricetrail.sources.history import History
from pricetrail.sources.jdbc import JdbcWarehouse
from pricetrail.sources.lake import Lake
from pricetrail.sources.rest import FetchPolicy, HttpTransport
from pricetrail.sources.service import ListingService, PriceService, RestService
from pricetrail.sources.storage import Location, find_latest_version
from pricetrail.sources.tables import read_feeds
from pricetrail.sources.warehouse import FolderWarehouse, Warehouse
from pricetrail.streaming.followers import STREAMING_JOBS


def _parse_page_count(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError("expected a whole number from 1")
    return int(text)


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return name, value


_OPTIONS = {
    "--service-url": {"help": "base URL of the live price service"},
    "--listings": {"help": "folder of raw feed tables that stand in for the service"},
    "--requests-per-second": {
        "type": float,
        "default": FetchPolicy.requests_per_second,
        "help": "the rate limit",
    },
    "--pages": {
        "type": _parse_page_count,
        "default": 1,
        "help": "pages of 60 deals to fetch (default: 1)",
    },
    "--date": {
        "type": date.fromisoformat,
        "nargs": "+",
        "action": "extend",
        "dest": "days",
        "help": "yyyy-MM-dd",
    },
    "--lake": {"help": "the raw lake"},
    "--snapshot-folders": {"help": "raw feeds kept as <day>/<entity>.json"},
    "--collectors": {
        "help": "raw feeds of many collectors, kept as <feed_id>/<day>/<entity>.json"
    },
    "--history": {"help": "the typed history"},
    "--master": {"help": "a master CSV file or folder"},
    "--backslash-escapes": {
        "action": "store_true",
        "help": "quotes are escaped with a backslash, not doubled",
    },
    "--single-file": {
        "action": "store_true",
        "help": "publish one plain file and not a folder of parts",
    },
    "--archive": {"help": "a folder of master CSV files, some of which may be damaged"},
    "--warehouse": {
        "help": "a table folder, or a JDBC URL with PRICETRAIL_DB_USER and PRICETRAIL_DB_PASSWORD set"
    },
    "--table": {
        "default": "game_prices",
        "help": "the table in a JDBC warehouse (default: game_prices)",
    },
    "--key-splits": {
        "nargs": "+",
        "default": (),
        "help": "ascending deal ids at which JDBC reads split each day",
    },
    "--audit": {"help": "where jobs put what they set aside"},
    "--strict": {
        "action": "store_true",
        "help": "fail on a null or repeated key, before any write",
    },
    "--tables": {"help": "folder of Parquet tables"},
    "--output": {"help": "where the result goes"},
    "--conf": {
        "type": _parse_setting,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "a Spark setting",
    },
}


def _resolve_days(args: Namespace) -> list[date]:
    return sorted(set(args.days or [datetime.now(UTC).date()]))


def _build_service(spark: SparkSession, args: Namespace) -> PriceService:
    if args.listings:
        return ListingService(read_feeds(spark, args.listings))
    policy = FetchPolicy(requests_per_second=args.requests_per_second)
    return RestService(spark, HttpTransport(args.service_url), policy)


def _build_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(Location(spark, args.lake))


def _feeds(spark: SparkSession, args: Namespace) -> FeedSource:
    return (
        _build_lake(spark, args)
        if args.lake
        else SnapshotFolders(Location(spark, args.snapshot_folders))
    )


def _build_history(spark: SparkSession, args: Namespace) -> History:
    return History(Location(spark, args.history))


def _resolve_dialect(args: Namespace) -> Dialect:
    return BACKSLASH_ESCAPES if args.backslash_escapes else DOUBLED_QUOTES


def _read_master(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_csv_strict(
        find_latest_version(Location(spark, args.master)), _resolve_dialect(args)
    )


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if not args.warehouse.startswith("jdbc:"):
        return FolderWarehouse(Location(spark, args.warehouse))
    env_vars = {"user": "PRICETRAIL_DB_USER", "password": "PRICETRAIL_DB_PASSWORD"}
    credentials = {
        name: os.environ[env_var]
        for name, env_var in env_vars.items()
        if env_var in os.environ
    }
    return JdbcWarehouse(
        spark, args.warehouse, args.table, credentials, key_splits=args.key_splits
    )


def _run(spark: SparkSession, args: Namespace) -> dict:
    """Ingest, refresh the history and/or master CSV, and load the warehouse. Dates default to today (UTC)."""
    inputs = (_build_service(spark, args), _build_lake(spark, args))
    master = args.master and Location(spark, args.master)
    run_args = (
        _build_warehouse(spark, args),
        Location(spark, args.audit),
        _resolve_days(args),
        args.pages,
    )
    if args.history:
        report = daily_run.run_daily(
            *inputs,
            _build_history(spark, args),
            *run_args,
            master,
            single_file=args.single_file,
        )
    else:
        report = daily_run.run_daily_via_master(*inputs, master, *run_args)
    return {
        "ingest": report.ingest,
        "refresh": report.refresh.counts(),
        "load": report.load.counts(),
    }


def _ingest(spark: SparkSession, args: Namespace) -> dict:
    """Ingest deals, games and stores from the service into the lake. Dates default to today (UTC)."""
    return ingest.ingest_snapshots(
        _build_service(spark, args),
        _build_lake(spark, args),
        _resolve_days(args),
        args.pages,
    )


def _refresh(spark: SparkSession, args: Namespace) -> dict:
    """Append ingested days after the high-water mark to the history and/or master CSV."""
    if not args.history:
        return publish.refresh_master(
            _feeds(spark, args), Location(spark, args.master)
        ).counts()
    report = refresh.refresh_history(_feeds(spark, args), _build_history(spark, args))
    return report.counts() | (_publish(spark, args) if args.master else {})


def _backfill(spark: SparkSession, args: Namespace) -> dict:
    """Backfill all ingested days that are missing from the history."""
    return refresh.backfill_history(
        _feeds(spark, args), _build_history(spark, args)
    ).counts()


def _rebuild(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild the given days of the history from the current raw data."""
    rebuilt = refresh.rebuild_days(
        _feeds(spark, args), _build_history(spark, args), args.days
    )
    return {day.isoformat(): counts._asdict() for day, counts in rebuilt.items()}


def _refresh_collectors(spark: SparkSession, args: Namespace) -> dict:
    """Refresh the history shared by multiple collectors and report files that block a collector's refresh."""
    objects = read_collector_folders(Location(spark, args.collectors))
    history = collectors.collector_history_table(Location(spark, args.history))
    return collectors.refresh_collectors(
        objects, history, Location(spark, args.audit)
    )._asdict()


def _load(spark: SparkSession, args: Namespace) -> dict:
    """Insert rows with new keys into the warehouse from a master CSV or the history (all days or the given ones)."""
    targets = _build_warehouse(spark, args), Location(spark, args.audit)
    if args.master:
        return archive.load_master(
            Location(spark, args.master),
            *targets,
            _resolve_dialect(args),
            strict=args.strict,
        ).counts()
    return daily_run.load_history(
        _build_history(spark, args), *targets, args.days, strict=args.strict
    ).counts()


def _load_archive(spark: SparkSession, args: Namespace) -> dict:
    """Insert rows with new keys into the warehouse from a folder of master CSV files."""
    records = read_csv_files(Location(spark, args.archive), _resolve_dialect(args))
    audit = Location(spark, args.audit)
    return archive.load_archive(
        records, _build_warehouse(spark, args), audit, strict=args.strict
    ).counts()


def _merge(spark: SparkSession, args: Namespace) -> dict:
    """Merge a corrected master CSV into the warehouse, updating changed rows."""
    return load.merge_corrections(
        cast_master(_read_master(spark, args)), _build_warehouse(spark, args)
    ).counts()


def _import(spark: SparkSession, args: Namespace) -> dict:
    """Import the days in an existing master CSV into the history."""
    return {
        "rows_written": publish.import_master(
            _read_master(spark, args), _build_history(spark, args)
        )
    }


def _publish(spark: SparkSession, args: Namespace) -> dict:
    """Publish the history as the master CSV."""
    publish.export_history(
        _build_history(spark, args),
        Location(spark, args.master),
        single_file=args.single_file,
    )
    return {"published": args.master}


def _compact(spark: SparkSession, args: Namespace) -> dict:
    """Compact small files in each daily partition of the history or a file-based warehouse."""
    table = (
        _build_history(spark, args)
        if args.history
        else FolderWarehouse(Location(spark, args.warehouse))
    )
    return upkeep.compact_days(table)._asdict()


def _review_lake(spark: SparkSession, args: Namespace) -> dict:
    """List which old raw partitions are safe to delete (all facts are in the history) and which must be retained."""
    retention = sorted(
        upkeep.evaluate_raw_retention(
            _build_lake(spark, args), _build_history(spark, args)
        ).collect()
    )
    return {
        outcome: [str(row[0]) for row in retention if row.outcome == outcome]
        for outcome in ("expired", "held")
    }


def _dashboard(spark: SparkSession, args: Namespace) -> dict:
    """Refresh the dashboard extracts at --output, for all days unless dates are given."""
    dashboard.refresh_dashboard(
        _build_warehouse(spark, args).read(), Location(spark, args.output), args.days
    )
    return {"published": args.output}


def _follow(spark: SparkSession, args: Namespace) -> dict:
    """Incrementally update the table at --output from files added to --tables since the last run."""
    STREAMING_JOBS[args.name](args.tables, Location(spark, args.output))
    return {"updated": args.output}


def _query(spark: SparkSession, args: Namespace) -> dict:
    """Run a named query on a folder of tables. Show the first rows if --output is not set."""
    result = get_all_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
    return {"query": args.name, "output": args.output}


def build_parser() -> ArgumentParser:
    """Build the argument parser and its subcommands."""
    parser = ArgumentParser(prog="pricetrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, required: str, optional: str = ""
    ) -> ArgumentParser:
        """Register a subcommand. The first ``required`` option is its input; ``|`` separates alternatives."""
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action, inputs=required.split()[0].split("|"))
        for alternatives in required.split():
            group = subparser.add_mutually_exclusive_group(required=True)
            for option in alternatives.split("|"):
                group.add_argument(option, **_OPTIONS[option])
        for option in [*optional.split(), "--conf"]:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    service_opts = "--service-url|--listings"
    fetch_opts = "--date --pages --requests-per-second"
    output_opts = "--history --master --single-file"
    jdbc_opts = "--table --key-splits"
    add_command(
        "run",
        _run,
        f"{service_opts} --lake --warehouse --audit",
        f"{output_opts} {fetch_opts} {jdbc_opts}",
    )
    add_command("ingest", _ingest, f"{service_opts} --lake", fetch_opts)
    add_command("refresh", _refresh, "--lake|--snapshot-folders", output_opts)
    add_command("backfill", _backfill, "--lake|--snapshot-folders --history")
    add_command("rebuild", _rebuild, "--lake|--snapshot-folders --history --date")
    add_command(
        "refresh-collectors", _refresh_collectors, "--collectors --history --audit"
    )
    add_command(
        "load",
        _load,
        "--history|--master --warehouse --audit",
        f"--date {jdbc_opts} --strict --backslash-escapes",
    )
    add_command(
        "load-archive",
        _load_archive,
        "--archive --warehouse --audit",
        f"{jdbc_opts} --strict --backslash-escapes",
    )
    add_command(
        "merge", _merge, "--master --warehouse", f"{jdbc_opts} --backslash-escapes"
    )
    add_command("import", _import, "--master --history", "--backslash-escapes")
    add_command("publish", _publish, "--history --master", "--single-file")
    add_command("compact", _compact, "--history|--warehouse")
    add_command("review-lake", _review_lake, "--lake --history")
    add_command("dashboard", _dashboard, "--warehouse --output", f"--date {jdbc_opts}")
    add_command("follow", _follow, "--tables --output").add_argument(
        "name", choices=STREAMING_JOBS
    )
    query_names = sorted(get_all_queries())
    query_parser = add_command("query", _query, "--tables", "--output")
    query_parser.add_argument(
        "name", choices=query_names, metavar="NAME", help=", ".join(query_names)
    )
    return parser


def _validate_input_exists(spark: SparkSession, args: Namespace) -> None:
    """Raise if the input location is missing. Jobs treat it as empty, so a mistyped path would go unnoticed."""
    for option in args.inputs:
        uri = getattr(args, option.removeprefix("--").replace("-", "_"))
        is_location = uri and option != "--service-url" and not uri.startswith("jdbc:")
        if is_location and not find_latest_version(Location(spark, uri)):
            raise StorageError(f"{option} {uri} does not exist")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is non-zero if any stage fails."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.action in (_run, _refresh) and not (args.history or args.master):
        parser.error("--history or --master is required")
    if args.action is _load and args.master and args.days:
        parser.error(
            "a master is always loaded whole, so --date goes only with --history"
        )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pricetrail").setLevel(logging.INFO)
    spark = build_session(dict(args.conf))
    try:
        _validate_input_exists(spark, args)
        counts = args.action(spark, args)
    except PriceTrailError as error:
        print(f"pricetrail: {error}", file=sys.stderr)
        return 1
    print(json.dumps(counts))
    return 0
