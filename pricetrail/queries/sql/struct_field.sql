SELECT snapshot_date, info.gameid, info.title, cheapestpriceever.price, cheapestpriceever.date FROM raw_games
