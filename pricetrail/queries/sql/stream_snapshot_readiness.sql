SELECT
    feed_id,
    snapshot_date,
    count(modified_at) = 3 AS ready,
    coalesce(string_agg(entity, ',' ORDER BY entity) FILTER (modified_at IS NULL), '') AS missing_entities,
    CASE WHEN ready THEN (epoch_us(max(modified_at)) - epoch_us(min(modified_at))) // 1000000 END AS wait_seconds
FROM ${snapshot_path} LEFT JOIN raw_files USING (feed_id, object_key)
GROUP BY feed_id, snapshot_date
HAVING count(modified_at) > 0
