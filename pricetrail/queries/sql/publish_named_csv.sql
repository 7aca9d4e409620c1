SELECT * EXCLUDE (file_path) FROM master_rows
