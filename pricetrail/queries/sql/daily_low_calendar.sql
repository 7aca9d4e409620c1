WITH lows AS ${daily_lows},
calendar AS (
    SELECT game_id,
        unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM lows
    GROUP BY game_id
)
SELECT calendar.*, lowest_price, (calendar_date - snapshot_date)::INTEGER AS age_days
FROM calendar ASOF JOIN lows ON calendar.game_id = lows.game_id AND calendar_date >= snapshot_date
