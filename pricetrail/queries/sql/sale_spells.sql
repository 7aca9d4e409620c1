WITH sales AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY deal_id ORDER BY day_no) AS spell
    FROM ${numbered_prices}
    WHERE is_on_sale
)
SELECT
    deal_id,
    min(snapshot_date) AS first_date,
    max(snapshot_date) AS last_date,
    (last_date - first_date + 1)::INTEGER AS length_days,
    min(sale_price) FILTER (sale_price >= 0) AS lowest_price,
    (first_date - lag(last_date) OVER (PARTITION BY deal_id ORDER BY spell))::INTEGER AS days_since_previous,
    last_date = (SELECT max(snapshot_date) FROM warehouse_prices) AS ongoing
FROM sales
GROUP BY deal_id, spell
