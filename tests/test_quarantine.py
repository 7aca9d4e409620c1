"""Tests for splitting deals into accepted and quarantined rows."""

from pricetrail.operators.facts import clean_deals
from pricetrail.plans.quarantine import ValidatedDealsTable
from pricetrail.sources.tables import read_table
from tests.support import assert_same_rows, collect_rows


def test_union_of_accepted_and_quarantined_deals_matches_input(spark, tables, folder):
    raw_deals_df = read_table(spark, tables, "raw_deals")
    validated_table = ValidatedDealsTable(folder)
    report = validated_table.add(raw_deals_df)
    accepted = collect_rows(validated_table.accepted())
    quarantined = collect_rows(clean_deals(validated_table.quarantined()))

    assert report == (len(accepted), len(quarantined))
    assert_same_rows(accepted + quarantined, collect_rows(clean_deals(raw_deals_df)))
    assert set(
        collect_rows(validated_table.quarantined(), *raw_deals_df.columns)
    ) < set(collect_rows(raw_deals_df))
