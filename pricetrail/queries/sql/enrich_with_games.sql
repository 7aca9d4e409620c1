SELECT * FROM ${clean_deals} LEFT JOIN ${game_dimension} USING (snapshot_date, game_id)
