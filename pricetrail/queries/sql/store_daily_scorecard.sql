SELECT
    snapshot_date,
    store_id,
    count(*) AS deal_count,
    count(DISTINCT game_id) AS game_count,
    count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date) AS deal_share,
    avg(CASE WHEN priced THEN (original_price - sale_price)::DOUBLE / original_price::DOUBLE END) AS mean_discount,
    (list(sale_price ORDER BY sale_price) FILTER (priced))[(count(*) FILTER (priced) + 1) // 2] AS median_price
FROM (SELECT *, original_price > 0 AND sale_price BETWEEN 0 AND original_price AS priced FROM warehouse_prices)
WHERE is_on_sale
GROUP BY snapshot_date, store_id
