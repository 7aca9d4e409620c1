SELECT game_id, snapshot_date, min(sale_price) AS lowest_price
FROM warehouse_prices
WHERE game_id IS NOT NULL AND sale_price >= 0
GROUP BY ALL
