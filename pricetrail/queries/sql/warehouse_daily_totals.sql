SELECT snapshot_date, count(*) AS row_count, count(DISTINCT deal_id) AS deal_count,
    sum(sale_price)::DECIMAL(22, 2) AS sale_price_total
FROM warehouse_prices
GROUP BY snapshot_date
