SELECT
    entity,
    landed_at::DATE AS landed_date,
    count(*) AS record_count,
    count(*) FILTER (landed_at::DATE > snapshot_date) AS late_count,
    max(landed_at::DATE - snapshot_date)::INTEGER AS max_delay_days
FROM (
    SELECT 'deals' AS entity, snapshot_date, landed_at FROM raw_deals
    UNION ALL SELECT 'games', snapshot_date, landed_at FROM raw_games
    UNION ALL SELECT 'stores', snapshot_date, landed_at FROM raw_stores
)
GROUP BY ALL
