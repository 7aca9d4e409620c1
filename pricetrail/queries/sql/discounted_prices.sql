SELECT *, ((original_price - sale_price) * 100)::DOUBLE / (original_price * 100)::DOUBLE AS discount
FROM warehouse_prices
WHERE is_on_sale AND original_price > 0 AND sale_price BETWEEN 0 AND original_price
