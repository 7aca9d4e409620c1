WITH marked AS (
    SELECT *, lag((day_no + 1, is_on_sale, original_price, sale_price)) OVER (PARTITION BY deal_id ORDER BY day_no)
        IS DISTINCT FROM (day_no, is_on_sale, original_price, sale_price) AS begins
    FROM ${numbered_prices}
)
SELECT deal_id, first_date, max(snapshot_date) AS last_date, is_on_sale, original_price, sale_price,
    count(*) AS snapshot_count
FROM (
    SELECT *, max(snapshot_date) FILTER (begins) OVER (PARTITION BY deal_id ORDER BY day_no) AS first_date FROM marked
)
GROUP BY ALL
