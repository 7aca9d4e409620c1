SELECT * FROM ${game_dimension} JOIN ${distinct_game_ids} USING (snapshot_date, game_id)
