SELECT
    game_id,
    snapshot_date,
    first(p.store_id ORDER BY price, p.store_id) AS store_id,
    first(deal_id ORDER BY price, p.store_id) AS deal_id,
    min(price) AS best_price,
    list(price ORDER BY price)[2] AS runner_up_price,
    count(*) AS store_count
FROM ${store_prices} AS p
GROUP BY game_id, snapshot_date
