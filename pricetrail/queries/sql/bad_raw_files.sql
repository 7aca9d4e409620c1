SELECT feed_id, snapshot_date || '/' || entity || '.json' AS object_key, file_state
FROM ${validate_raw_snapshots}
WHERE file_state NOT IN ('ok', 'empty')
