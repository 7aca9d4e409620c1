WITH priced AS (SELECT * FROM warehouse_prices WHERE sale_price >= 0)
SELECT
    today.snapshot_date,
    today.store_id,
    today.deal_id,
    earlier.snapshot_date AS previous_date,
    earlier.sale_price AS previous_price,
    today.sale_price,
    (earlier.sale_price - today.sale_price)::DECIMAL(12, 2) AS price_drop,
    row_number() OVER (
        PARTITION BY today.snapshot_date, today.store_id ORDER BY price_drop DESC, today.deal_id
    )::INTEGER AS place
FROM priced today ASOF JOIN priced earlier
    ON today.deal_id = earlier.deal_id AND today.snapshot_date > earlier.snapshot_date
WHERE today.sale_price < earlier.sale_price
QUALIFY place <= 10
