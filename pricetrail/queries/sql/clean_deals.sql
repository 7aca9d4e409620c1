SELECT store_id, game_id, deal_id, game_title, is_on_sale, original_price, sale_price, metacritic_score,
    rating_text, rating, deal_score, release_date, thumbnail_url, snapshot_date
FROM ${typed_deals}
