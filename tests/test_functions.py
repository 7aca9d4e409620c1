"""Test column functions on edge-case values. The malformed inputs are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from pricetrail.functions import conversions, json_text, object_keys, titles
from tests.support import collect_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def apply(request, spark):
    """Provide a helper that maps each input to a column function's result, with and without ANSI mode."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def evaluate(column_fn, inputs) -> dict:
        df = session.createDataFrame(pa.table({"value": list(inputs)})).repartition(1)
        return dict(
            collect_rows(df.select("value", column_fn(col("value")).alias("result")))
        )

    return evaluate


def test_to_flag(apply):
    expected = dict.fromkeys(["1", "t", "TRUE", "y", " Yes\n"], True) | dict.fromkeys(
        ["0", "F", "false", "no"], False
    )
    expected |= dict.fromkeys(["2", "on", "", "1\u2028", "\x001", "yeſ", None])
    assert apply(conversions.to_flag, expected) == expected


def test_to_decimal(apply):
    valid_cases = {
        "19.995": "20.00",
        "-0.005": "-0.01",
        "\t4.99\v": "4.99",
        "+.5": "0.50",
        "5.": "5.00",
    }
    valid_cases |= {
        "1.2345679E7": "12345679.00",
        "9999999999.994": "9999999999.99",
        "0" * 60 + "1": "1.00",
    }
    valid_cases |= {
        "1e-999999999": "0.00",
        "0e99": "0.00",
        "5e-3": "0.01",
        "0.004" + "9" * 60: "0.00",
    }
    invalid_inputs = ["9999999999.995", "1e2147483647", "1e99999999999"]
    invalid_inputs += ["NaN", "Infinity", "4,99", "٤", "1d", "1e", ".", "", None]
    expected = {
        text: Decimal(number) for text, number in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert apply(conversions.to_decimal, expected) == expected


def test_to_integer(apply):
    expected = {
        "85.7": 85,
        "-85.7": -85,
        ".5": 0,
        "-.5": 0,
        " 85 ": 85,
        "+85.": 85,
        "-2147483648.9": -(2**31),
    }
    expected |= dict.fromkeys(["2147483648", "1e2", "N/A", ".", "-", "8 5", "", None])
    assert apply(conversions.to_integer, expected) == expected


def test_to_date(apply):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
    }
    expected |= dict.fromkeys(
        [
            "2023-02-29",
            "2024-4-2",
            "0000-01-01",
            "2024-02-01\n",
            "2024-02-01T00",
            "",
            None,
        ]
    )
    assert apply(conversions.to_date, expected) == expected


def test_epoch_to_date(apply):
    expected = {
        0: date(1970, 1, 1),
        -1: date(1969, 12, 31),
        1_704_067_199: date(2023, 12, 31),
    }
    expected |= {-62_135_596_800: date.min, 253_402_300_799: date.max}
    expected |= dict.fromkeys(
        [-62_135_596_801, 253_402_300_800, 2**63 - 1, -(2**63), None]
    )
    assert apply(conversions.epoch_to_date, expected) == expected


NON_RECORD_JSON = [
    '{"error": "x"}',
    "null",
    "7",
    "[1]",
    "[null]",
    '["{}"]',
    "[[]]",
    "[{}, 3]",
]
MALFORMED_JSON = ["", " ", "[{}", "[{}] x", "[{}]]", "[{}],[{}]", "[{},]"]
MALFORMED_JSON += ["[{'a': 1}]", '[{"a": NaN}]', '[{"a": "\n"}]', None]


def test_record_count_is_null_unless_array_of_objects(apply):
    expected = {
        "[]": 0,
        " [ {} ]\n": 1,
        '[{"mark": [1]}, {"a": "]"}, {"a": 1, "a": 2}]': 3,
    }
    expected |= dict.fromkeys(NON_RECORD_JSON + MALFORMED_JSON)
    assert apply(json_text.record_count, expected) == expected


def test_is_json_requires_exactly_one_valid_value(apply):
    expected = dict.fromkeys(["[]", *NON_RECORD_JSON], True) | dict.fromkeys(
        MALFORMED_JSON, False
    )
    assert apply(json_text.is_json, expected) == expected


def test_split_records_preserves_fields_and_numeric_literals(apply):
    body = '[\n {"a": 2.50, "b": [1e400, -0.10], "c": "3.5 \\" 4.5"},\n {"é": {"n": 12345678901234567890123}}\n]'
    assert apply(json_text.split_records, [body])[body] == [
        '{"a":2.50,"b":[1e400,-0.10],"c":"3.5 \\" 4.5"}',
        '{"é":{"n":12345678901234567890123}}',
    ]


def test_decode_records_reads_numbers_as_strings_and_nulls_invalid_epochs(apply):
    cheapest_prices = [
        '{"price": 2.50, "date": 17}',
        '{"date": "17", "price": "1"}',
        '{"date": 17.0, "price": 1e1}',
        "3",
    ]
    body = (
        "["
        + ",".join(
            f'{{"cheapestPriceEver": {price_json}, "info": {{"gameID": 7}}}}'
            for price_json in cheapest_prices
        )
        + "]"
    )
    games = apply(lambda text: json_text.decode_records(text, "games"), [body])[body]
    assert [game["info"]["gameid"] for game in games] == ["7"] * 4
    assert [game["cheapestpriceever"] for game in games] == [
        {"price": "2.50", "date": 17},
        {"price": "1", "date": None},
        {"price": "1e1", "date": None},
        None,
    ]


def test_large_body_is_decoded_without_truncation(apply):
    body = json.dumps(
        [
            {"dealID": number, "title": 'x\\"' * 50, "salePrice": 1.5}
            for number in range(20_000)
        ]
    )
    last_id = apply(
        lambda text: json_text.decode_records(text, "deals")[19_999]["dealid"], [body]
    )
    assert list(last_id.values()) == ["19999"]


def test_extracts_date_and_entity_from_object_keys(apply):
    expected_dates = {
        "2024-04-09/deals.json": date(2024, 4, 9),
        "2024-04-09/": date(2024, 4, 9),
    }
    expected_dates |= dict.fromkeys(
        [
            "2024-04-09",
            "tmp/deals.json",
            "2024-02-30/deals.json",
            "/2024-04-09/deals.json",
        ]
    )
    assert apply(object_keys.folder_date, expected_dates) == expected_dates
    expected_entities = {"d/games.json": "games"} | dict.fromkeys(
        ["d/old/games.json", "d/games.json.bak", "d/games.json\n"]
    )
    assert apply(object_keys.feed_entity, expected_entities) == expected_entities


def test_title_normalization_and_trigrams_use_code_points(apply):
    expected_titles = {"Café: Part ٢™ 🎲": "cafépart٢", "𐐀 𐐁": "𐐨𐐩", "...": ""}
    assert apply(titles.title_form, expected_titles) == expected_titles
    expected_trigrams = {"𐐨𐐩a𐐨": ["𐐨𐐩a", "𐐩a𐐨"], "aaaa": ["aaa"], "ab": []}
    assert apply(titles.trigrams, expected_trigrams) == expected_trigrams
