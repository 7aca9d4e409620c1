WITH measures AS (
    SELECT game_id, 'critic' AS measure, max(metacritic_score)::DOUBLE AS value
    FROM warehouse_prices WHERE metacritic_score BETWEEN 1 AND 100 GROUP BY game_id
    UNION ALL SELECT game_id, 'rating', max(rating)
    FROM warehouse_prices WHERE rating BETWEEN 1 AND 100 GROUP BY game_id
    UNION ALL SELECT game_id, 'price', max(original_price) FROM ${discounted_prices} GROUP BY game_id
    UNION ALL SELECT game_id, 'discount', max(discount) FROM ${discounted_prices} GROUP BY game_id
),
pairs (measure_a, measure_b) AS (
    VALUES ('critic', 'discount'), ('critic', 'price'), ('critic', 'rating'),
        ('discount', 'price'), ('discount', 'rating'), ('price', 'rating')
)
SELECT measure_a, measure_b, count(a.value) AS game_count,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS correlation
FROM pairs LEFT JOIN (measures a JOIN measures b USING (game_id)) ON a.measure = measure_a AND b.measure = measure_b
GROUP BY measure_a, measure_b
