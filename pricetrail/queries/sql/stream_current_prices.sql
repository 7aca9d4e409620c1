SELECT deal_id, game_id, store_id, sale_price, snapshot_date,
    min(sale_price) OVER (PARTITION BY deal_id) AS lowest_price
FROM ${typed_deals}
WHERE deal_id IS NOT NULL AND sale_price >= 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY deal_id ORDER BY snapshot_date DESC, landed_at DESC, sale_price, game_id, store_id
)
