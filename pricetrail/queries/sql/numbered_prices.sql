SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS day_no FROM warehouse_prices
