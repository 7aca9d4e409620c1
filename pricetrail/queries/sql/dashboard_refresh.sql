WITH savings AS (
    SELECT snapshot_date, avg(discount) AS mean_discount,
        sum(original_price - sale_price)::DECIMAL(22, 2) AS savings_total
    FROM ${discounted_prices}
    GROUP BY snapshot_date
)
SELECT
    snapshot_date,
    count(*) AS listings,
    count(*) FILTER (is_on_sale) AS deals_on_sale,
    count(DISTINCT game_id) FILTER (is_on_sale) AS games_on_sale,
    count(*) FILTER (is_on_sale AND sale_price BETWEEN 0 AND cheapest_price_ever) AS deals_at_lowest_ever,
    mean_discount,
    savings_total
FROM warehouse_prices LEFT JOIN savings USING (snapshot_date)
GROUP BY ALL
