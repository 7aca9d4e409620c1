SELECT * EXCLUDE (file_path) FROM master_rows
UNION ALL BY NAME
SELECT COLUMNS(*)::VARCHAR FROM ${union_snapshots}
