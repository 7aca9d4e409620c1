SELECT
    w.deal_id,
    w.snapshot_date,
    w.store_id,
    w.original_price,
    min(earlier.original_price) AS earlier_list_price,
    (w.original_price - w.sale_price)::DECIMAL(12, 2) AS claimed_saving,
    (earlier_list_price - w.sale_price)::DECIMAL(12, 2) AS real_saving
FROM warehouse_prices w JOIN warehouse_prices earlier
    ON earlier.deal_id = w.deal_id AND w.snapshot_date - earlier.snapshot_date BETWEEN 1 AND 30
WHERE w.is_on_sale AND w.sale_price BETWEEN 0 AND w.original_price AND earlier.original_price > 0
GROUP BY w.deal_id, w.snapshot_date, w.store_id, w.original_price, w.sale_price
HAVING w.original_price > earlier_list_price
