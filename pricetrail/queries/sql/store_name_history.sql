WITH daily AS (
    SELECT store_id, snapshot_date, min(store_name) AS store_name
    FROM (SELECT snapshot_date, store_id, store_name FROM warehouse_prices UNION ALL ${store_dimension})
    WHERE store_id IS NOT NULL AND store_name IS NOT NULL
    GROUP BY store_id, snapshot_date
),
renames AS (
    SELECT * FROM daily
    QUALIFY store_name IS DISTINCT FROM lag(store_name) OVER (PARTITION BY store_id ORDER BY snapshot_date)
)
SELECT store_id, (row_number() OVER timeline)::INTEGER AS version_no, store_name, snapshot_date AS valid_from,
    lead(snapshot_date) OVER timeline AS valid_to
FROM renames
WINDOW timeline AS (PARTITION BY store_id ORDER BY snapshot_date)
