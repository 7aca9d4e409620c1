"""Two days of mock API data and the expected history rows."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

from pricetrail.schemas import COLUMNS
from tests.support import day

_ALPHA_DEAL = {
    "dealID": "d1",
    "gameID": "10",
    "storeID": "1",
    "title": "Alpha",
    "isOnSale": "1",
    "normalPrice": "19.99",
    "salePrice": "4.99",
    "metacriticScore": "85",
    "steamRatingText": "Positive",
    "steamRatingPercent": "92",
    "dealRating": "8.5",
    "releaseDate": 1_700_000_000,
    "thumb": "a.jpg",
    "unread": "kept in the lake",
}
_UNMATCHED_DEAL = {
    "dealID": "d2",
    "gameID": "30",
    "storeID": "9",
    "title": 'Café "Tycoon", II',
    "metacriticScore": "N/A",
}

SNAPSHOTS = {
    day(1): {
        "deals": [_ALPHA_DEAL, _UNMATCHED_DEAL],
        "games": [
            {
                "info": {"gameID": "10"},
                "cheapestPriceEver": {"price": "3.99", "date": 1_600_000_000},
            }
        ],
        "stores": [{"storeID": "1", "storeName": "Store One"}],
    },
    day(2): {
        "deals": [_ALPHA_DEAL | {"salePrice": "2.99"}],
        "games": [],
        "stores": [{"storeID": "1", "storeName": "Store One Plus"}],
    },
}

_ALPHA_FACT = {
    "store_id": "1",
    "game_id": "10",
    "deal_id": "d1",
    "game_title": "Alpha",
    "is_on_sale": True,
    "original_price": Decimal("19.99"),
    "sale_price": Decimal("4.99"),
    "metacritic_score": 85,
    "rating_text": "Positive",
    "rating": 92,
    "deal_score": Decimal("8.5"),
    "release_date": date(2023, 11, 14),
    "thumbnail_url": "a.jpg",
    "store_name": "Store One",
    "snapshot_date": day(1),
}
_FACTS = [
    _ALPHA_FACT
    | {
        "cheapest_price_ever": Decimal("3.99"),
        "cheapest_price_ever_date": date(2020, 9, 13),
    },
    {
        "store_id": "9",
        "game_id": "30",
        "deal_id": "d2",
        "game_title": 'Café "Tycoon", II',
        "snapshot_date": day(1),
    },
    _ALPHA_FACT
    | {
        "sale_price": Decimal("2.99"),
        "store_name": "Store One Plus",
        "snapshot_date": day(2),
    },
]
HISTORY_ROWS = [tuple(fact.get(name) for name in COLUMNS) for fact in _FACTS]


def write_snapshot(
    root: Path, snapshot_day: date, content_day: date | None = None
) -> Path:
    """Write a day's three feeds as indented JSON arrays, and return the snapshot directory."""
    output_dir = root / snapshot_day.isoformat()
    output_dir.mkdir(parents=True, exist_ok=True)
    for entity, records in SNAPSHOTS[content_day or snapshot_day].items():
        (output_dir / f"{entity}.json").write_text(
            json.dumps(records, indent=4, ensure_ascii=False), encoding="utf-8"
        )
    return output_dir


def write_api_responses(root: Path, snapshot_day: date) -> str:
    """Write a day's mock API responses to files named after the request paths, and return their base URL."""
    snapshot = SNAPSHOTS[snapshot_day]
    game_ids = ",".join(sorted({deal["gameID"] for deal in snapshot["deals"]}))
    request_paths = {
        "deals": "deals?onSale=1&sortBy=dealRating&pageSize=60&pageNumber=0",
        "games": f"games?ids={game_ids}&format=array",
        "stores": "stores",
    }
    output_dir = root / f"service-{snapshot_day}"
    output_dir.mkdir()
    for entity, request_path in request_paths.items():
        (output_dir / request_path).write_text(
            json.dumps(snapshot[entity]), encoding="utf-8"
        )
    return output_dir.as_uri()
