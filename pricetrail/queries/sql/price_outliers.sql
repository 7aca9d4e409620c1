WITH priced AS (SELECT deal_id, snapshot_date, game_id, sale_price FROM warehouse_prices WHERE sale_price > 0),
medians AS (
    SELECT game_id, list(sale_price ORDER BY sale_price)[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY game_id
)
SELECT *, CASE WHEN sale_price > median_price THEN 'high' ELSE 'low' END AS direction
FROM priced JOIN medians USING (game_id)
WHERE sale_price > 10 * median_price OR 10 * sale_price < median_price
