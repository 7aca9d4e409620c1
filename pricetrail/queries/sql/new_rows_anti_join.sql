SELECT * FROM ${type_master_rows} ANTI JOIN warehouse_prices USING (deal_id, snapshot_date)
