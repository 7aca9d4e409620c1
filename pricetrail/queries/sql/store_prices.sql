SELECT game_id, snapshot_date, store_id, min(sale_price) AS price,
    first(deal_id ORDER BY sale_price, deal_id) AS deal_id
FROM warehouse_prices
WHERE game_id IS NOT NULL AND store_id IS NOT NULL AND sale_price >= 0
GROUP BY game_id, snapshot_date, store_id
