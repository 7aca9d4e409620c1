WITH prices AS ${store_prices}
SELECT
    a.store_id AS store_a,
    b.store_id AS store_b,
    count(*) AS meetings,
    count(*) FILTER (a.price < b.price) AS a_cheaper,
    count(*) FILTER (a.price > b.price) AS b_cheaper,
    count(*) FILTER (a.price = b.price) AS equal_price,
    sum(a.price - b.price)::DECIMAL(22, 2) AS difference_total
FROM prices a JOIN prices b USING (game_id, snapshot_date)
WHERE a.store_id < b.store_id
GROUP BY ALL
