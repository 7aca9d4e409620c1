WITH observations AS (
    SELECT DISTINCT store_id, deal_id, snapshot_date, sale_price
    FROM ${on_sale_filter}
    WHERE deal_id IS NOT NULL AND store_id IS NOT NULL AND sale_price >= 0
)
SELECT store_id, snapshot_date - days_before::INTEGER AS period_start, count(*) AS observations,
    sum(sale_price)::DECIMAL(22, 2) AS price_total, min(sale_price) AS lowest_price
FROM (SELECT *, unnest(range(7)) AS days_before FROM observations)
GROUP BY ALL
