SELECT deal_id, snapshot_date AS date_text, ${to_date: snapshot_date} AS snapshot_date FROM master_rows
