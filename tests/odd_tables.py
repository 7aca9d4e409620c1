"""Small synthetic tables of edge-case values, including deliberately malformed files.

Values are sampled from short lists with a fixed seed, so ties, duplicates and nulls are common.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pricetrail.schemas import COLUMNS, EXTERNAL_COLUMNS, TABLES

IDS = ["7", "007", "7 ", "10", "2", "a", "A", "", "é", "\uffee", "😀", "1,2", None]
TEXTS = [
    "Alpha",
    "ALPHA!",
    " Alpha\t",
    'The "Best", Game',
    "back\\slash\\",
    "two\nlines",
    "carriage\r\nreturn",
    "\\N",
    "NA",
    "",
    "...",
    "Зулмир 星港 🎲",
    "𐐀𐐁𐐂𐐃 saga of the long night",
    "𐐀𐐁𐐂𐐃 saga of the long nights",
    None,
]
FLAGS = [
    "1",
    "1",
    "1",
    "1",
    "true",
    " Yes\n",
    "T",
    "0",
    "no",
    "2",
    "on",
    "",
    "1\u00a0",
    None,
]
NUMBERS = [
    "4.99",
    "4.99",
    "9.99",
    "0",
    "-1.00",
    " 19.995 ",
    "8.45",
    "1e1",
    "+.5",
    "5.",
    "1.2345679E7",
    "1000.0",
]
NUMBERS += ["99999999999.99", "NaN", "4,99", "٤", "\x014", "1d", "", None]
INTEGERS = [
    "85",
    "85.7",
    ".5",
    "-.5",
    " 85 ",
    "-1",
    "0",
    "1e2",
    "99999999999",
    ".",
    "N/A",
    "",
    None,
]
EPOCHS = [
    0,
    -1,
    1_700_000_000,
    1_700_000_000_000,
    -62_135_596_800,
    253_402_300_799,
    2**63 - 1,
    None,
]
DATE_TEXTS = [
    "2017-06-10",
    "0001-01-01",
    "1582-10-10",
    "0000-01-01",
    "2024-4-2",
    "2024-02-30",
    " 2024-03-01",
    "",
    None,
]
PRICES = [
    Decimal(text)
    for text in "0.00 -1.00 0.49 4.99 4.99 4.99 9.99 9.99 19.99 499.00".split()
] + [None]

RAW_DAYS = [date(2024, 3, day) for day in (3, 5, 8, 9, 10, 11, 14)]
MASTER_DAYS = ["2024-03-01", "2024-03-04", "2024-03-05", "2024-03-06"]
WAREHOUSE_DAYS = [
    date(2024, 1, 25) + timedelta(days)
    for days in range(40)
    if days % 9 != 4 and days != 21
]
INVALID_JSON_BODIES = [
    "",
    "<html>Bad gateway</html>",
    '{"error": "try later"}',
    '[{"dealID": "1"',
    "[{}] x",
    "[1]",
    "[null]",
]
INVALID_JSON_BODIES += ['["{}"]', "[[]]", "null", "[{}],[{}]", "[{'dealID': '1'}]"]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet, leaving unspecified tables empty, and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "raw_deals": _random_raw_rows(rng, _random_deal, 900),
        "raw_games": _random_raw_rows(rng, _random_game, 120),
        "raw_stores": _random_raw_rows(rng, _random_store, 80),
        "master_rows": _with_duplicates(
            rng, [_random_master_row(rng) for _ in range(200)]
        ),
        "warehouse_prices": _random_warehouse_rows(rng),
        "csv_files": _random_csv_files(rng),
        "raw_files": _random_raw_files(rng),
        "api_responses": _random_api_responses(rng),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 8)


def _random_timestamp(rng: random.Random, day: date) -> datetime:
    delay = rng.choice(
        [
            timedelta(hours=9),
            timedelta(hours=9),
            timedelta(days=3, microseconds=1),
            timedelta(hours=-1),
        ]
    )
    return datetime.combine(day, datetime.min.time()) + delay


def _random_deal(rng: random.Random) -> dict:
    choices = {
        "dealID": IDS + [f"d{number}" for number in range(40)],
        "gameID": IDS
        + [str(number) for number in range(100, 130)] * (rng.random() < 0.5),
        "storeID": IDS,
        "title": TEXTS,
        "isOnSale": FLAGS,
        "normalPrice": NUMBERS,
        "salePrice": NUMBERS,
        "metacriticScore": INTEGERS,
        "steamRatingText": TEXTS,
        "steamRatingPercent": INTEGERS,
        "dealRating": NUMBERS,
        "releaseDate": EPOCHS,
        "thumb": TEXTS,
    }
    return {name: rng.choice(values) for name, values in choices.items()}


def _random_game(rng: random.Random) -> dict:
    info = {"gameID": rng.choice(IDS), "title": rng.choice(TEXTS)}
    cheapest_price = {"price": rng.choice(NUMBERS), "date": rng.choice(EPOCHS)}
    return {
        "info": info if rng.random() < 0.9 else None,
        "cheapestPriceEver": cheapest_price if rng.random() < 0.9 else None,
    }


def _random_store(rng: random.Random) -> dict:
    return {"storeID": rng.choice(IDS), "storeName": rng.choice(TEXTS)}


def _lowercase_keys(value):
    return (
        {key.lower(): _lowercase_keys(item) for key, item in value.items()}
        if isinstance(value, dict)
        else value
    )


def _random_raw_rows(rng: random.Random, make_record, count: int) -> list[dict]:
    days = rng.choices(rng.sample(RAW_DAYS, len(RAW_DAYS) - 1), k=count)
    rows = [
        _lowercase_keys(make_record(rng))
        | {"snapshot_date": day, "landed_at": _random_timestamp(rng, day)}
        for day in days
    ]
    return _with_duplicates(rng, rows)


def _random_master_row(rng: random.Random) -> dict:
    column_choices = [
        IDS,
        IDS,
        IDS,
        TEXTS,
        FLAGS,
        NUMBERS,
        NUMBERS,
        INTEGERS,
        TEXTS,
        INTEGERS,
        NUMBERS,
        DATE_TEXTS,
        TEXTS,
    ]
    column_choices += [
        NUMBERS,
        DATE_TEXTS,
        TEXTS,
        MASTER_DAYS * 4 + ["2024-4-2", "2025-02-30", None],
    ]
    row = {
        name: rng.choice(values)
        for name, values in zip(COLUMNS, column_choices, strict=True)
    }
    return row | {
        "file_path": rng.choice(["B/1.csv", "a/1.csv", "a/10.csv", "a/2.csv", "é.csv"])
    }


def _random_warehouse_rows(rng: random.Random) -> list[dict]:
    scores = [0, 40, 80, 80, 100, 101, None]
    choices = {
        "store_id": IDS,
        "game_id": IDS,
        "game_title": TEXTS,
        "is_on_sale": [True, True, True, False, None],
        "original_price": PRICES,
        "sale_price": PRICES,
        "metacritic_score": scores,
        "rating_text": ["Mixed", "mixed", "", None],
        "rating": scores,
        "deal_score": [0, 5, 10, None],
        "release_date": [date(1970, 1, 1), date(1970, 1, 2), date(2020, 5, 5), None],
        "cheapest_price_ever": PRICES,
        "store_name": TEXTS,
    }
    rows = []
    for deal_id in IDS[:-1] + [f"d{number}" for number in range(25)]:
        state = {name: rng.choice(values) for name, values in choices.items()}
        for day in WAREHOUSE_DAYS:
            state |= {
                name: rng.choice(values)
                for name, values in choices.items()
                if rng.random() < 0.15
            }
            if rng.random() < 0.8:
                rows.append(state | {"deal_id": deal_id, "snapshot_date": day})
    return rows


def _format_csv_cell(rng: random.Random, value: str | None) -> str:
    if value and not any(char in value for char in '",\n') and rng.random() < 0.8:
        return value
    return (
        ""
        if value is None
        else '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
    )


def _random_csv_files(rng: random.Random) -> list[dict]:
    def make_valid_csv() -> str:
        column_order = rng.sample(range(len(COLUMNS)), len(COLUMNS))
        rows = [EXTERNAL_COLUMNS] + [
            list(_random_master_row(rng).values()) for _ in range(12)
        ]
        lines = [
            ",".join(_format_csv_cell(rng, row[index]) for index in column_order)
            for row in rows
        ]
        return "".join(line + rng.choice(["\n", "\n", "\n\n"]) for line in lines)

    header = ",".join(EXTERNAL_COLUMNS)
    bodies = {
        "a.csv": make_valid_csv(),
        "Z/deep/er.csv": "\n" + make_valid_csv().rstrip("\n"),
        "short and long.csv": make_valid_csv()
        + "1,2,3\n"
        + "," * 17
        + "\n"
        + "," * 16
        + "\n",
        "stray_quotes.csv": "\n".join(
            [header, *(f"1,2,x,{title}{',' * 13}" for title in ('5" disk', '"a\\b"'))]
        ),
        "unclosed.csv": make_valid_csv()
        + "," * 16
        + '"never closed\\"\n'
        + "," * 16
        + "\n",
        "header_only.csv": header + "\n",
        "empty.csv": "",
        "missing_column.csv": header.replace("rating,", "") + "\n" + "," * 15 + "\n",
        "doubled_column.csv": header.replace("rating,", "deal_id,")
        + "\n"
        + "," * 16
        + "\n",
        "upper.CSV": make_valid_csv(),
        "old.csv.bak": make_valid_csv(),
    }
    modified_at = _random_timestamp(rng, RAW_DAYS[0])
    return [
        {"file_path": path, "modified_at": modified_at, "body": body}
        for path, body in bodies.items()
    ]


def _random_json_body(rng: random.Random, entity: str) -> str:
    schema_drift = {
        "deals": [
            {"storeID": 7},
            {"salePrice": 4.99},
            {"releaseDate": "1700000000"},
            {"releaseDate": 1.5},
        ],
        "games": [
            {"info": {"gameID": 7}},
            {"info": "7"},
            {"cheapestPriceEver": {"price": 2, "date": "17"}},
        ],
        "stores": [{"storeID": 10}, {"STOREID": "2"}],
    }
    extra_fields = [
        {},
        {},
        {"regions": ["north"], "isActive": True},
        {"extra": {"note": 'a "1.50" {'}, "": None},
    ]
    make_record = {"deals": _random_deal, "games": _random_game}.get(
        entity, _random_store
    )
    records = [
        make_record(rng) | rng.choice(extra_fields + schema_drift.get(entity, []))
        for _ in range(rng.choice([0, 9, 16]))
    ]
    return json.dumps(
        _with_duplicates(rng, records),
        indent=rng.choice([None, 4]),
        ensure_ascii=rng.random() < 0.3,
    )


def _random_raw_files(rng: random.Random) -> list[dict]:
    rows = []
    for feed_id, invalid_body in enumerate([None] * 4 + INVALID_JSON_BODIES):
        files = {
            f"{day}/{entity}.json": _random_json_body(rng, entity)
            for day in RAW_DAYS[1:4]
            for entity in ("deals", "games", "stores")
        }
        if invalid_body is not None:
            files[rng.choice(list(files))] = invalid_body
        if feed_id == 0:
            del files[f"{RAW_DAYS[2]}/games.json"]
            files["2024-03-20/notes.txt"] = "only a stray file"
        invalid_keys = [
            "tmp/deals.json",
            "2024-02-30/deals.json",
            "2024-03-21",
            f"{RAW_DAYS[1]}/old/deals.json",
        ]
        files |= dict.fromkeys(
            [*invalid_keys, f"{RAW_DAYS[1]}/deals.json.bak"], "not json"
        )
        rows += [
            {
                "feed_id": feed_id,
                "object_key": key,
                "modified_at": _random_timestamp(rng, RAW_DAYS[0]),
                "body": body,
            }
            for key, body in files.items()
        ]
    return rows


def _random_api_responses(rng: random.Random) -> list[dict]:
    params_by_endpoint = {
        "deals": [
            "pageSize=60&pageNumber=0",
            "pageNumber=01&onSale=1",
            "pageNumber=1234567890",
            "xpageNumber=2",
        ],
        "games": [
            "ids=7,007,7,,10&format=array",
            "format=array&ids=7 ,a,é",
            "format=array",
        ],
        "stores": [""],
        "Deals": ["pageNumber=0"],
        "": [""],
    }
    rows = []
    for response_id in range(260):
        endpoint = rng.choice(["deals", "games"] * 2 + list(params_by_endpoint))
        run_id = rng.randrange(6)
        rows.append(
            {
                "response_id": response_id,
                "feed_id": rng.randrange(3),
                "run_id": run_id,
                "snapshot_date": RAW_DAYS[run_id // 3],
                "endpoint": endpoint,
                "params": rng.choice(params_by_endpoint[endpoint]),
                "requested_at": _random_timestamp(rng, RAW_DAYS[0]),
                "elapsed_ms": (
                    rng.choice([None, 20, 20, rng.randrange(900)]) if endpoint else None
                ),
                "http_status": rng.choice([200] * 12 + [404, 429, 500, None]),
                "body": (
                    _random_json_body(rng, endpoint)
                    if rng.random() < 0.85
                    else rng.choice([*INVALID_JSON_BODIES, None])
                ),
            }
        )
    return rows
