WITH best AS ${top_deals}
SELECT *, count(*) AS record_count
FROM (
    SELECT snapshot_date, 'deals' AS entity, deal_id AS record_id FROM best
    UNION ALL
    SELECT snapshot_date, 'games', game_id FROM ${game_dimension} SEMI JOIN best USING (snapshot_date, game_id)
    UNION ALL
    SELECT snapshot_date, 'stores', storeid FROM raw_stores
)
GROUP BY ALL
