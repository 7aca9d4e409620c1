WITH keyed AS (
    SELECT file_path, deal_id, ${to_date: snapshot_date} AS day, [*COLUMNS(* EXCLUDE (file_path))] AS cells
    FROM master_rows
)
SELECT
    deal_id,
    day AS snapshot_date,
    CASE WHEN deal_id IS NULL OR day IS NULL THEN 'null_key' ELSE 'repeated' END AS violation,
    count(*) AS row_count,
    count(DISTINCT file_path) AS file_count,
    count(DISTINCT cells) AS version_count
FROM keyed
GROUP BY deal_id, day
HAVING violation = 'null_key' OR row_count > 1
