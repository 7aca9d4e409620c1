SELECT deal_id, w.snapshot_date, w.game_id, sale_price, min(lowest_price) AS prior_low,
    sale_price < prior_low AS beats_prior_low
FROM warehouse_prices w LEFT JOIN ${daily_lows} AS lows
    ON lows.game_id = w.game_id AND lows.snapshot_date BETWEEN w.snapshot_date - 30 AND w.snapshot_date - 1
WHERE is_on_sale AND w.game_id IS NOT NULL AND sale_price >= 0
GROUP BY deal_id, w.snapshot_date, w.game_id, sale_price
