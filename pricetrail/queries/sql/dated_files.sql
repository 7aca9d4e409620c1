SELECT * FROM (
    SELECT
        *,
        ${to_date: regexp_extract(object_key, '^([^/]*)/', 1)} AS snapshot_date,
        nullif(regexp_extract(object_key, '^[^/]*/(deals|games|stores)\.json$', 1), '') AS entity
    FROM raw_files
)
WHERE snapshot_date IS NOT NULL
