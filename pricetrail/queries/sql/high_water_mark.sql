SELECT coalesce(max(snapshot_date), DATE '1900-01-01') AS high_water_mark FROM ${normalize_keys}
