-- Expects a relation game_records with one JSON object per row in its column record.
SELECT
    * EXCLUDE (record),
    record ->> '$.info.gameID' AS gameid,
    record ->> '$.info.title' AS title,
    record ->> '$.cheapestPriceEver.price' AS price,
    ${json_integer: json_extract(record, '$.cheapestPriceEver.date')} AS date
FROM game_records
