WITH candidates AS (SELECT * REPLACE ('' AS file_path) FROM ${conform_warehouse_schema})
SELECT * FROM warehouse_prices
UNION ALL BY NAME
SELECT * FROM ${least_candidates} ANTI JOIN warehouse_prices USING (deal_id, snapshot_date)
