SELECT dealid, snapshot_date, metacriticscore, steamratingpercent, metacritic_score, rating FROM ${typed_deals}
