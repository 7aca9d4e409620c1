WITH classified AS (
    SELECT file_path, m.deal_id, m.snapshot_date,
        CASE
            WHEN m.deal_id IS NULL OR m.snapshot_date IS NULL THEN 'bad_key'
            WHEN w.deal_id IS NOT NULL THEN 'loaded'
            WHEN file_path > min(file_path) OVER (PARTITION BY m.deal_id, m.snapshot_date) THEN 'blocked'
            ELSE 'new'
        END AS kind
    FROM ${normalize_keys} AS m LEFT JOIN warehouse_prices AS w USING (deal_id, snapshot_date)
)
SELECT
    file_path,
    count(*) AS row_count,
    count(*) FILTER (kind = 'bad_key') AS bad_key_rows,
    count(*) FILTER (kind = 'loaded') AS loaded_rows,
    count(*) FILTER (kind = 'blocked') AS blocked_rows,
    count(*) FILTER (kind = 'new') AS new_rows,
    count(DISTINCT (deal_id, snapshot_date)) FILTER (kind = 'new') AS new_keys,
    (SELECT count(*) FROM warehouse_prices) AS existing_keys
FROM classified
GROUP BY file_path
