-- The fact is joined on snapshot_date alone, so that column carries the collector along with the day.
WITH sound AS (
    SELECT {'feed_id': feed_id, 'day': snapshot_date} AS snapshot_date, entity, record
    FROM ${file_records}
    WHERE feed_id NOT IN (SELECT feed_id FROM ${validate_raw_snapshots} WHERE NOT snapshot_usable)
),
deal_records AS (SELECT * FROM sound WHERE entity = 'deals'),
raw_deals AS ${decoded_deals},
raw_games AS (
    SELECT
        snapshot_date,
        {'gameid': record ->> '$.info.gameID'} AS info,
        {
            'price': record ->> '$.cheapestPriceEver.price',
            'date': ${json_integer: json_extract(record, '$.cheapestPriceEver.date')}
        } AS cheapestpriceever
    FROM sound
    WHERE entity = 'games'
),
raw_stores AS (
    SELECT snapshot_date, record ->> 'storeID' AS storeid, record ->> 'storeName' AS storename
    FROM sound
    WHERE entity = 'stores'
)
SELECT fact.snapshot_date.feed_id, * REPLACE (fact.snapshot_date.day AS snapshot_date)
FROM ${daily_price_fact} AS fact
