SELECT game_id, max(metacritic_score) FILTER (metacritic_score BETWEEN 1 AND 100) AS known_score
FROM warehouse_prices
WHERE game_id IS NOT NULL
GROUP BY game_id
