SELECT deal_id, snapshot_date, game_id, game_title, store_name, sale_price, cheapest_price_ever,
    sale_price < cheapest_price_ever AS new_record,
    (
        SELECT min(other.snapshot_date) FROM warehouse_prices other
        WHERE other.deal_id = w.deal_id AND other.sale_price BETWEEN 0 AND w.sale_price
    ) AS first_this_low
FROM warehouse_prices w
WHERE is_on_sale AND sale_price BETWEEN 0 AND cheapest_price_ever
