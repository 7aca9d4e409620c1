SELECT * FROM warehouse_prices
UNION ALL BY NAME
SELECT * FROM ${warehouse_append} ANTI JOIN warehouse_prices USING (deal_id, snapshot_date)
