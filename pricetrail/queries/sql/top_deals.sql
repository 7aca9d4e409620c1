SELECT *, row_number() OVER (
    PARTITION BY snapshot_date
    ORDER BY deal_score DESC NULLS LAST, deal_id, store_id, game_id, game_title, original_price, sale_price,
        metacritic_score, rating_text, rating, release_date, thumbnail_url
)::INTEGER AS place
FROM ${on_sale_filter}
QUALIFY place <= 60
