SELECT * FROM ${type_master_rows}
WHERE deal_id IS NOT NULL AND snapshot_date IS NOT NULL
QUALIFY rank() OVER (PARTITION BY deal_id, snapshot_date ORDER BY file_path) = 1
