WITH days AS (
    SELECT game_id, store_id, snapshot_date, min(sale_price) FILTER (sale_price >= 0) AS low,
        snapshot_date - lag(snapshot_date) OVER (PARTITION BY game_id, store_id ORDER BY snapshot_date) AS gap
    FROM ${on_sale_filter}
    WHERE game_id IS NOT NULL AND store_id IS NOT NULL
    GROUP BY game_id, store_id, snapshot_date
)
SELECT game_id, store_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
    count(*)::INTEGER AS days_seen, min(low) AS lowest_price
FROM (
    SELECT *, count(*) FILTER (gap > 2) OVER (PARTITION BY game_id, store_id ORDER BY snapshot_date) AS promotion
    FROM days
)
GROUP BY game_id, store_id, promotion
