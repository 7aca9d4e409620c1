SELECT * FROM ${clean_deals} LEFT JOIN ${store_dimension} USING (snapshot_date, store_id)
