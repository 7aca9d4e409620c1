"""Raw feeds from many collectors in shared partitions: ``entity=<entity>/snapshot_date=<day>/``, as JSON Lines.

Partitioning by collector and day would create millions of small files. Instead, each line wraps its record in
an envelope that identifies the collector, run and response it came from.
"""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    from_json,
    inline,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    when,
)

from pricetrail.functions import json_text
from pricetrail.operators.days import distinct_days
from pricetrail.operators.joins import lookup_join
from pricetrail.operators.responses import LANDING_KEY
from pricetrail.schemas import DATE, DAY, ENTITIES, INT, LONG, TEXT, record
from pricetrail.sources.day_table import read_days, write_partitions
from pricetrail.sources.storage import Location

_ENVELOPE_SCHEMA = record(
    feed_id=LONG, endpoint=TEXT, run_id=LONG, response_id=LONG, record_no=INT
)
_OTHER_ENDPOINTS = "other"


class ResponseLake:
    """Stores the records from the latest run for each collector, day and endpoint."""

    def __init__(self, location: Location):
        self.location = location

    def _lines(self, days: Collection[date] | None) -> DataFrame:
        schema = record(value=TEXT, snapshot_date=DATE)
        folders = [
            self.location / f"entity={entity}"
            for entity in [*ENTITIES, _OTHER_ENDPOINTS]
        ]
        lines_df = reduce(
            DataFrame.unionByName,
            [read_days(folder, schema, days, "text") for folder in folders],
        )
        return lines_df.select(
            "value", DAY, inline(array(from_json("value", _ENVELOPE_SCHEMA)))
        )

    def land(self, responses_df: DataFrame) -> None:
        """Upsert the records of logged responses by landing key, replacing data from the same or an earlier run.

        An empty response is written as an envelope without a record, so that it still replaces earlier data.
        """
        elements = posexplode_outer(json_text.split_records(col("body"))).alias(
            "record_no", "record"
        )
        envelope = to_json(struct(*_ENVELOPE_SCHEMA.fieldNames()))
        line = format_string(
            '%s,"record":%s}', regexp_replace(envelope, r"\}\z", ""), "record"
        )
        lines_df = responses_df.select("*", elements).select(
            *LANDING_KEY, "run_id", line.alias("value")
        )
        if self.location.exists():
            lines_df = self._merged_with_stored(lines_df, distinct_days(responses_df))
        entity = when(col("endpoint").isin(ENTITIES), col("endpoint")).otherwise(
            _OTHER_ENDPOINTS
        )
        output_df = lines_df.select(entity.alias("entity"), DAY, "value")
        write_partitions(
            output_df,
            self.location,
            replace=True,
            by=["entity", DAY],
            file_format="text",
        )

    def _merged_with_stored(
        self, incoming_df: DataFrame, days: Collection[date]
    ) -> DataFrame:
        def with_rank(df: DataFrame, is_new: bool) -> DataFrame:
            return df.select(
                *LANDING_KEY,
                "value",
                struct("run_id", lit(is_new).alias("is_new")).alias("rank"),
            )

        combined_df = with_rank(incoming_df, True).unionByName(
            with_rank(self._lines(days), False)
        )
        max_rank_df = combined_df.groupBy(*LANDING_KEY).agg(F.max("rank").alias("rank"))
        return lookup_join(
            combined_df, max_rank_df, [*LANDING_KEY, "rank"], "left_semi"
        )

    def records(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the landed records with their lineage columns, ``record_id`` and raw JSON in ``record_json``."""
        record_json = regexp_extract(
            "value", r'(?s),"record_no":\d+,"record":(.*)\}\z', 1
        )
        df = (
            self._lines(days)
            .filter(col("record_no").isNotNull())
            .withColumn("record_json", record_json)
        )
        ids = [
            when(
                col("endpoint") == entity,
                json_text.record_id(
                    json_text.decode_record(col("record_json"), entity), entity
                ),
            )
            for entity in ENTITIES
        ]
        return df.select(
            *LANDING_KEY,
            "response_id",
            "record_no",
            coalesce(*ids).alias("record_id"),
            "record_json",
        )
