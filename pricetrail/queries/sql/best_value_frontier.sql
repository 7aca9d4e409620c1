WITH games AS (
    SELECT snapshot_date, game_id, min(sale_price) AS best_price, max(rating) AS rating
    FROM warehouse_prices
    WHERE is_on_sale AND game_id IS NOT NULL AND sale_price >= 0 AND rating BETWEEN 1 AND 100
    GROUP BY snapshot_date, game_id
)
SELECT * FROM games
WHERE NOT EXISTS (
    SELECT 1 FROM games other
    WHERE other.snapshot_date = games.snapshot_date
        AND other.best_price <= games.best_price AND other.rating >= games.rating
        AND (other.best_price < games.best_price OR other.rating > games.rating)
)
