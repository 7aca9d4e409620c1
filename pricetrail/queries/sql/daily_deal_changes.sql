WITH steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM warehouse_prices)
    QUALIFY previous_date IS NOT NULL
),
later AS (SELECT steps.*, deal_id, sale_price FROM steps JOIN warehouse_prices USING (snapshot_date)),
earlier AS (SELECT steps.*, deal_id, sale_price FROM steps JOIN warehouse_prices w ON w.snapshot_date = previous_date)
SELECT
    snapshot_date,
    deal_id,
    previous_date,
    CASE
        WHEN earlier.deal_id IS NULL THEN 'appeared'
        WHEN later.deal_id IS NULL THEN 'disappeared'
        WHEN earlier.sale_price IS DISTINCT FROM later.sale_price THEN 'repriced'
    END AS change_kind,
    earlier.sale_price AS old_price,
    later.sale_price AS new_price
FROM earlier FULL JOIN later USING (snapshot_date, previous_date, deal_id)
WHERE change_kind IS NOT NULL
