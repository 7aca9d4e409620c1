SELECT game_id, store_id, avg(discount) AS actual_discount
FROM ${discounted_prices}
WHERE game_id IS NOT NULL AND store_id IS NOT NULL
    AND snapshot_date > (SELECT max(snapshot_date) - 14 FROM warehouse_prices)
GROUP BY ALL
