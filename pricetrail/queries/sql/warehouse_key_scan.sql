SELECT deal_id, snapshot_date FROM warehouse_prices SEMI JOIN ${normalize_keys} USING (snapshot_date)
