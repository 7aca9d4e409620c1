WITH landed AS (
    SELECT snapshot_date, count(*) AS records_before
    FROM (
        SELECT snapshot_date FROM raw_deals
        UNION ALL SELECT snapshot_date FROM raw_games
        UNION ALL SELECT snapshot_date FROM raw_stores
    )
    GROUP BY snapshot_date
),
missing AS (
    SELECT snapshot_date, count(*) AS lacking
    FROM (SELECT * FROM ${daily_price_fact} EXCEPT ALL SELECT * FROM ${incremental_refresh})
    GROUP BY snapshot_date
)
SELECT
    snapshot_date,
    coalesce(lacking, 0) AS missing_rows,
    CASE
        WHEN snapshot_date > max(snapshot_date) OVER () - 14 THEN 'recent'
        WHEN lacking > 0 THEN 'held'
        ELSE 'expired'
    END AS outcome,
    records_before,
    CASE WHEN outcome = 'expired' THEN 0 ELSE records_before END AS records_after
FROM landed LEFT JOIN missing USING (snapshot_date)
