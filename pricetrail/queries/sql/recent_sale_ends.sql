WITH prices AS ${numbered_prices}
SELECT today.deal_id, today.snapshot_date, tomorrow.is_on_sale IS NOT TRUE AS ended
FROM prices today LEFT JOIN prices tomorrow ON tomorrow.deal_id = today.deal_id AND tomorrow.day_no = today.day_no + 1
WHERE today.is_on_sale AND (SELECT max(day_no) FROM prices) - today.day_no BETWEEN 1 AND 14
