WITH deals AS (
    SELECT
        snapshot_date,
        (SELECT count(*) FROM raw_games g WHERE g.snapshot_date = d.snapshot_date AND g.info.gameid = d.gameid)
            AS games,
        (SELECT count(*) FROM raw_stores s WHERE s.snapshot_date = d.snapshot_date AND s.storeid = d.storeid)
            AS stores
    FROM raw_deals d
),
unused AS (SELECT * FROM ${game_dimension} ANTI JOIN ${distinct_game_ids} USING (snapshot_date, game_id))
SELECT
    snapshot_date,
    count(*) AS deal_rows,
    count(*) FILTER (games = 0) AS without_game,
    count(*) FILTER (stores = 0) AS without_store,
    sum(greatest(games, 1) * greatest(stores, 1))::BIGINT AS fact_rows,
    (SELECT count(*) FROM unused WHERE unused.snapshot_date = deals.snapshot_date) AS unused_game_rows
FROM deals
GROUP BY snapshot_date
