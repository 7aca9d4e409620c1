SELECT * EXCLUDE (file_path) FROM ${type_master_rows}
UNION ALL BY NAME
SELECT * FROM ${union_snapshots}
