SELECT
    changed.*,
    CASE WHEN previous.deal_id IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind,
    previous.sale_price AS previous_sale_price
FROM (SELECT * FROM ${warehouse_append} EXCEPT SELECT * FROM warehouse_prices) AS changed
LEFT JOIN warehouse_prices AS previous USING (deal_id, snapshot_date)
