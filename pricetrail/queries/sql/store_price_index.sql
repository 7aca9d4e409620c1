SELECT store_id, snapshot_date, count(*) AS deal_count, 100 * exp(avg(ln(sale_price / usual_price))) AS price_index
FROM (
    SELECT *, exp(avg(ln(sale_price)) OVER (PARTITION BY deal_id)) AS usual_price
    FROM warehouse_prices
    WHERE sale_price > 0
)
GROUP BY ALL
