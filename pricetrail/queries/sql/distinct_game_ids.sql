SELECT DISTINCT snapshot_date, gameid AS game_id FROM raw_deals WHERE gameid IS NOT NULL
