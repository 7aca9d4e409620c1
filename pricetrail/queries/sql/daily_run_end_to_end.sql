WITH candidates AS (
    SELECT '' AS file_path, * EXCLUDE (place) REPLACE (round(deal_score)::INTEGER AS deal_score)
    FROM ${top_deals}
    LEFT JOIN ${game_dimension} USING (snapshot_date, game_id)
    LEFT JOIN ${store_dimension} USING (snapshot_date, store_id)
)
SELECT * FROM ${least_candidates}
