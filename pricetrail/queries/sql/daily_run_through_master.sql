WITH candidates AS (
    SELECT * REPLACE ('' AS file_path) FROM ${conform_warehouse_schema}
    UNION ALL BY NAME
    SELECT '' AS file_path, * EXCLUDE (place) REPLACE (round(deal_score)::INTEGER AS deal_score)
    FROM ${top_deals}
    LEFT JOIN ${game_dimension} USING (snapshot_date, game_id)
    LEFT JOIN ${store_dimension} USING (snapshot_date, store_id)
    WHERE snapshot_date > ${high_water_mark}
),
stored AS (
    SELECT * FROM warehouse_prices
    UNION ALL BY NAME
    SELECT * FROM ${least_candidates} ANTI JOIN warehouse_prices USING (deal_id, snapshot_date)
)
SELECT * REPLACE (coalesce(master_records, 0) AS master_records)
FROM stored
LEFT JOIN (SELECT deal_id, snapshot_date, count(*) AS master_records FROM candidates GROUP BY ALL)
    USING (deal_id, snapshot_date)
