WITH history AS ${normalize_keys}
SELECT *, coalesce(snapshot_date < (SELECT max(snapshot_date) FROM history), false) AS behind_mark
FROM ${daily_price_fact} ANTI JOIN history USING (snapshot_date)
