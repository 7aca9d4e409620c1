WITH seen AS (
    SELECT snapshot_date, 'landed' AS stage FROM raw_deals
    UNION ALL SELECT snapshot_date, 'transformed' FROM ${normalize_keys}
    UNION ALL SELECT snapshot_date, 'loaded' FROM warehouse_prices
),
calendar AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM seen
),
counts AS (
    SELECT
        snapshot_date,
        count(*) FILTER (stage = 'landed') AS raw_count,
        count(*) FILTER (stage = 'transformed') AS master_count,
        count(*) FILTER (stage = 'loaded') AS warehouse_count,
        sum(count(stage)) OVER (ORDER BY snapshot_date) AS rows_so_far
    FROM calendar LEFT JOIN seen USING (snapshot_date)
    GROUP BY snapshot_date
)
SELECT
    * EXCLUDE (rows_so_far),
    CASE
        WHEN warehouse_count > 0 THEN 'loaded'
        WHEN master_count > 0 THEN 'transformed'
        WHEN raw_count > 0 THEN 'landed'
        ELSE 'missing'
    END AS stage,
    CASE WHEN stage = 'missing' THEN count(*) OVER (PARTITION BY rows_so_far)::INTEGER - 1 ELSE 0 END AS gap_days
FROM counts
