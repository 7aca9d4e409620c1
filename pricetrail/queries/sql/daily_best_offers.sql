SELECT snapshot_date, deal_id, game_title, store_name, sale_price,
    (original_price - sale_price)::DECIMAL(12, 2) AS saving,
    row_number() OVER (PARTITION BY snapshot_date ORDER BY saving DESC, deal_id)::INTEGER AS place
FROM ${discounted_prices}
QUALIFY place <= 20
