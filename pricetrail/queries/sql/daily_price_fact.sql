SELECT * EXCLUDE (snapshot_date), snapshot_date
FROM ${enrich_with_games} LEFT JOIN ${store_dimension} USING (snapshot_date, store_id)
