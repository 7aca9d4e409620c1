SELECT
    *,
    row_number() OVER (PARTITION BY feed_id ORDER BY snapshot_date)::INTEGER AS run_order,
    max(snapshot_date) OVER (PARTITION BY feed_id) AS run_label
FROM (SELECT *, ${high_water_mark} AS high_water_mark FROM ${snapshot_discovery})
WHERE snapshot_date > high_water_mark
