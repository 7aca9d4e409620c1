WITH files AS (
    SELECT feed_id, snapshot_date, entity, body,
        CASE WHEN ${is_record_array: body} THEN json_array_length(body)::BIGINT END AS record_count
    FROM ${snapshot_path} LEFT JOIN raw_files USING (feed_id, object_key)
)
SELECT
    feed_id,
    snapshot_date,
    entity,
    CASE
        WHEN body IS NULL THEN 'missing'
        WHEN NOT json_valid(body) THEN 'corrupt'
        WHEN record_count IS NULL THEN 'not_records'
        WHEN record_count = 0 THEN 'empty'
        ELSE 'ok'
    END AS file_state,
    record_count,
    count(record_count) OVER (PARTITION BY feed_id, snapshot_date) = 3 AS snapshot_usable
FROM files
