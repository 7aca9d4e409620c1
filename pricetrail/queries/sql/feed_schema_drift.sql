WITH records AS (SELECT *, count(*) OVER (PARTITION BY entity) AS entity_records FROM ${file_records})
SELECT
    entity,
    field.key AS field_name,
    CASE
        WHEN field.type = 'VARCHAR' THEN 'string'
        WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(field.type)
    END AS json_type,
    count(*) AS record_count,
    entity_records,
    count(DISTINCT feed_id) AS feed_count,
    min(snapshot_date) AS first_date,
    max(snapshot_date) AS last_date
FROM records, LATERAL json_each(record) AS field
GROUP BY ALL
