SELECT
    game_id,
    first(game_title ORDER BY snapshot_date DESC, deal_id) FILTER (game_title IS NOT NULL) AS game_title,
    first(metacritic_score ORDER BY snapshot_date DESC, deal_id) FILTER (metacritic_score IS NOT NULL)
        AS metacritic_score,
    first(rating ORDER BY snapshot_date DESC, deal_id) FILTER (rating IS NOT NULL) AS rating,
    first(release_date ORDER BY snapshot_date DESC, deal_id) FILTER (release_date IS NOT NULL) AS release_date,
    min(snapshot_date) AS first_seen,
    max(snapshot_date) AS last_seen,
    count(DISTINCT deal_id) AS deal_count,
    count(DISTINCT store_id) AS store_count,
    min(sale_price) FILTER (sale_price >= 0) AS lowest_price
FROM warehouse_prices
WHERE game_id IS NOT NULL
GROUP BY game_id
