SELECT game_id, avg(ln(original_price)) AS mean_log_price, avg(discount) AS mean_discount
FROM ${discounted_prices}
WHERE game_id IS NOT NULL
GROUP BY game_id
