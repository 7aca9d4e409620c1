SELECT feed_id, snapshot_date, entity, unnest(json_extract(body, '$[*]')) AS record
FROM ${dated_files}
WHERE entity IS NOT NULL AND ${is_record_array: body}
