"""Quarantine deals with key violations or failed conversions, as a strict alternative to lenient cleaning."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, struct, when

from pricetrail.operators.facts import DEAL_FIELDS
from pricetrail.quality.deals import flag_deals
from pricetrail.schemas import DAY, BOOLEAN, HISTORY, TABLES, TEXT, record
from pricetrail.sources.batch_table import BatchTable
from pricetrail.sources.storage import Location

log = logging.getLogger(__name__)

_TYPED_DEAL_SCHEMA = record(
    **{name: HISTORY[name].dataType for name in [*DEAL_FIELDS, DAY]}
)
_QUARANTINE_SCHEMA = record(
    TABLES["raw_deals"], null_key=BOOLEAN, repeated_key=BOOLEAN, failed_fields=TEXT
)


class QuarantineReport(NamedTuple):
    """Accepted and quarantined row counts, which sum to the input row count."""

    accepted: int
    quarantined: int


class ValidatedDealsTable:
    """Stores accepted and quarantined deals as two partitions of one table, so one write commits both atomically."""

    def __init__(self, location: Location):
        self._table = BatchTable(
            location,
            record(typed=_TYPED_DEAL_SCHEMA, raw=_QUARANTINE_SCHEMA, verdict=TEXT),
            ["verdict"],
        )

    def accepted(self) -> DataFrame:
        """Return the typed deals that have a valid key and no conversion failures."""
        return self._table.read().filter("verdict = 'accepted'").select("typed.*")

    def quarantined(self) -> DataFrame:
        """Return the quarantined deals in their raw form, with the rejection reasons."""
        return self._table.read().filter("verdict = 'quarantined'").select("raw.*")

    def add(self, raw_deals: DataFrame) -> QuarantineReport:
        """Validate raw deals and append each to either the accepted or the quarantined partition."""
        is_invalid = (
            col("null_key") | col("repeated_key") | (col("failed_fields") != "")
        )
        observation = Observation()
        classified_df = flag_deals(raw_deals).select(
            when(~is_invalid, struct(*_TYPED_DEAL_SCHEMA.fieldNames())).alias("typed"),
            when(is_invalid, struct(*_QUARANTINE_SCHEMA.fieldNames())).alias("raw"),
            when(is_invalid, "quarantined").otherwise("accepted").alias("verdict"),
        )
        self._table.append(
            classified_df.observe(
                observation,
                count("typed").alias("accepted"),
                count("raw").alias("quarantined"),
            )
        )
        report = QuarantineReport(**observation.get)
        log.info("accepted %d deals, quarantined %d", *report)
        return report
