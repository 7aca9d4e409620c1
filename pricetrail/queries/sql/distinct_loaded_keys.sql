SELECT DISTINCT deal_id, snapshot_date FROM warehouse_prices
