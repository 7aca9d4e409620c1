SELECT
    game_id,
    date_trunc('week', snapshot_date)::DATE AS week_start,
    first(lowest_price ORDER BY snapshot_date) AS open_price,
    max(lowest_price) AS high_price,
    min(lowest_price) AS low_price,
    last(lowest_price ORDER BY snapshot_date) AS close_price,
    count(*)::INTEGER AS observed_days
FROM ${daily_lows}
GROUP BY ALL
