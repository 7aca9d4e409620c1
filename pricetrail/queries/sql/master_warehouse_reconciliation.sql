WITH master AS (
    SELECT * EXCLUDE (file_path) FROM ${conform_warehouse_schema}
    WHERE deal_id IS NOT NULL AND snapshot_date IS NOT NULL
),
versions AS (
    SELECT * EXCLUDE (in_master), bool_or(in_master) AS in_master, NOT bool_and(in_master) AS in_warehouse
    FROM (SELECT *, true AS in_master FROM master UNION ALL SELECT *, false FROM warehouse_prices)
    GROUP BY ALL
),
per_key AS (
    SELECT snapshot_date, bool_or(in_master) AS in_master, bool_or(in_warehouse) AS in_warehouse, count(*) AS n
    FROM versions
    GROUP BY deal_id, snapshot_date
)
SELECT
    snapshot_date,
    count(*) FILTER (in_master AND in_warehouse AND n = 1) AS matching_keys,
    count(*) FILTER (in_master AND in_warehouse AND n > 1) AS differing_keys,
    count(*) FILTER (NOT in_warehouse) AS master_only_keys,
    count(*) FILTER (NOT in_master) AS warehouse_only_keys
FROM per_key
GROUP BY snapshot_date
