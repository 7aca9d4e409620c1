SELECT DISTINCT snapshot_date, deal_id, game_id, sale_price, cheapest_price_ever
FROM ${enrich_with_games}
WHERE deal_id IS NOT NULL AND is_on_sale AND sale_price BETWEEN 0 AND cheapest_price_ever
