SELECT
    snapshot_date,
    row_number() OVER (ORDER BY snapshot_date DESC)::INTEGER - 1 AS days_left,
    lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
    lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
FROM (SELECT DISTINCT snapshot_date FROM raw_deals WHERE snapshot_date > ${high_water_mark})
ORDER BY snapshot_date
