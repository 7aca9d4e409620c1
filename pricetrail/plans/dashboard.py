"""Small precomputed extracts that let the reporting dashboard avoid querying the warehouse."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from pricetrail.analytics.market import best_offers, daily_measures
from pricetrail.analytics.stores import store_daily_scorecard
from pricetrail.operators.days import exclude_days, filter_by_days
from pricetrail.sources.storage import (
    Location,
    find_latest_version,
    publish,
    temporary_folder,
)

# Each extract is computed independently per day, so an incremental refresh can reuse the other days.
EXTRACTS = {
    "daily_measures": daily_measures,
    "store_scorecard": store_daily_scorecard,
    "best_offers": best_offers,
}


def read_extract(dashboard_dir: Location, name: str) -> DataFrame:
    """Read the latest published version of one of the :data:`EXTRACTS`."""
    return dashboard_dir.spark.read.parquet((dashboard_dir / name).uri)


def refresh_dashboard(
    prices_df: DataFrame, dashboard_dir: Location, days: Collection[date] | None = None
) -> None:
    """Recompute the extracts and publish them together, so readers never see a mix of versions.

    With ``days``, only those days are read from the warehouse; the rest are copied from the previous version.
    """
    previous_version = None if days is None else find_latest_version(dashboard_dir)
    with temporary_folder(dashboard_dir.parent, "_staging") as staging_dir:
        for name, build_extract in EXTRACTS.items():
            if previous_version is None:
                extract_df = build_extract(prices_df)
            else:
                extract_df = build_extract(filter_by_days(prices_df, days)).unionByName(
                    exclude_days(read_extract(previous_version, name), days)
                )
            extract_df.write.parquet((staging_dir / "edition" / name).uri)
        publish(staging_dir / "edition", dashboard_dir)
