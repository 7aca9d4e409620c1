-- Expects a relation candidates with file_path and the warehouse's columns.
SELECT * EXCLUDE (file_path) FROM candidates
WHERE deal_id IS NOT NULL AND snapshot_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY deal_id, snapshot_date
    ORDER BY file_path, store_id, game_id, game_title, is_on_sale, original_price, sale_price, metacritic_score,
        rating_text, rating, deal_score, release_date, thumbnail_url, cheapest_price_ever,
        cheapest_price_ever_date, store_name
)
