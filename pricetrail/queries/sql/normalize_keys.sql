SELECT file_path, deal_id, ${to_date: snapshot_date} AS snapshot_date FROM master_rows
