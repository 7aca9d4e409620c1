WITH history AS (SELECT * EXCLUDE (file_path) FROM ${type_master_rows})
SELECT * FROM history ANTI JOIN raw_deals USING (snapshot_date)
UNION ALL BY NAME
SELECT * FROM ${daily_price_fact} SEMI JOIN history USING (snapshot_date)
