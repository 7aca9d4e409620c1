SELECT store_id, game_id, deal_id, game_title, is_on_sale, original_price, sale_price, metacritic_score,
    rating_text, rating, deal_score, release_date, thumbnail_url, snapshot_date,
    count(*) OVER (PARTITION BY deal_id, snapshot_date) AS copies
FROM ${typed_deals}
WHERE deal_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY deal_id, snapshot_date
    ORDER BY landed_at DESC, store_id, game_id, game_title, is_on_sale, original_price, sale_price,
        metacritic_score, rating_text, rating, deal_score, release_date, thumbnail_url
)
