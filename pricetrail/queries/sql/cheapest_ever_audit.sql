WITH claims AS (
    SELECT game_id, snapshot_date, min(cheapest_price_ever) AS claimed_low FROM warehouse_prices GROUP BY ALL
)
SELECT claims.*, lowest_price AS observed_low, lows.snapshot_date AS observed_low_date
FROM claims JOIN ${daily_lows} AS lows ON lows.game_id = claims.game_id AND lows.snapshot_date < claims.snapshot_date
WHERE claimed_low > lowest_price
QUALIFY 1 = row_number() OVER (
    PARTITION BY claims.game_id, claims.snapshot_date ORDER BY lowest_price, lows.snapshot_date
)
