"""Schemas for price records at each pipeline stage, from the price service to the warehouse."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(12, 2)
PRICE_TOTAL = DecimalType(22, 2)
SCORE = DecimalType(4, 1)

DAY = "snapshot_date"
KEY = ["deal_id", DAY]

# Name of the snapshot date column in master CSV files and the SQL table.
EXTERNAL_DAY = "date"


def record(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a schema from ``base``, with ``fields`` overriding the types of existing fields and appending new ones."""
    field_types = {field.name: field.dataType for field in base or []} | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def prepend_fields(base: StructType, /, **fields: DataType) -> StructType:
    """Return a schema with ``fields`` followed by the fields of ``base``."""
    return StructType([*record(**fields), *base])


def _lowercase_field_names(data_type: DataType) -> DataType:
    if not isinstance(data_type, StructType):
        return data_type
    return record(
        **{
            field.name.lower(): _lowercase_field_names(field.dataType)
            for field in data_type
        }
    )


# The service's JSON schema for each feed. Numbers are encoded as strings, except for epoch seconds.
FEED_JSON = {
    "deals": record(
        dealID=TEXT,
        gameID=TEXT,
        storeID=TEXT,
        title=TEXT,
        isOnSale=TEXT,
        normalPrice=TEXT,
        salePrice=TEXT,
        metacriticScore=TEXT,
        steamRatingText=TEXT,
        steamRatingPercent=TEXT,
        dealRating=TEXT,
        releaseDate=LONG,
        thumb=TEXT,
    ),
    "games": record(
        info=record(gameID=TEXT, title=TEXT),
        cheapestPriceEver=record(price=TEXT, date=LONG),
    ),
    "stores": record(storeID=TEXT, storeName=TEXT),
}
ENTITIES = list(FEED_JSON)

# The same schemas with the lowercase column names used in DataFrames.
FEED_COLUMNS = {
    entity: _lowercase_field_names(schema) for entity, schema in FEED_JSON.items()
}

# The 17 columns of the price history, in warehouse column order.
HISTORY = record(
    store_id=TEXT,
    game_id=TEXT,
    deal_id=TEXT,
    game_title=TEXT,
    is_on_sale=BOOLEAN,
    original_price=PRICE,
    sale_price=PRICE,
    metacritic_score=INT,
    rating_text=TEXT,
    rating=INT,
    deal_score=SCORE,
    release_date=DATE,
    thumbnail_url=TEXT,
    cheapest_price_ever=PRICE,
    cheapest_price_ever_date=DATE,
    store_name=TEXT,
    snapshot_date=DATE,
)
COLUMNS = HISTORY.fieldNames()
WAREHOUSE = record(HISTORY, deal_score=INT)
MASTER = record(**dict.fromkeys(COLUMNS, TEXT))
EXTERNAL_COLUMNS = [EXTERNAL_DAY if name == DAY else name for name in COLUMNS]

TABLES = {
    "raw_deals": record(FEED_COLUMNS["deals"], snapshot_date=DATE, landed_at=TIMESTAMP),
    "raw_games": record(FEED_COLUMNS["games"], snapshot_date=DATE, landed_at=TIMESTAMP),
    "raw_stores": record(
        FEED_COLUMNS["stores"], snapshot_date=DATE, landed_at=TIMESTAMP
    ),
    "raw_files": record(
        feed_id=LONG, object_key=TEXT, modified_at=TIMESTAMP, body=TEXT
    ),
    "csv_files": record(file_path=TEXT, modified_at=TIMESTAMP, body=TEXT),
    "master_rows": record(MASTER, file_path=TEXT),
    "warehouse_prices": WAREHOUSE,
    "api_responses": record(
        response_id=LONG,
        feed_id=LONG,
        run_id=LONG,
        snapshot_date=DATE,
        endpoint=TEXT,
        params=TEXT,
        requested_at=TIMESTAMP,
        elapsed_ms=INT,
        http_status=INT,
        body=TEXT,
    ),
}
