SELECT
    grouping(month_start, store_id, rating_text, release_year)::INTEGER AS rolled_up,
    month_start,
    store_id,
    rating_text,
    release_year,
    count(*) AS listing_count,
    count(DISTINCT game_id) AS game_count,
    sum(original_price)::DECIMAL(22, 2) AS list_total,
    sum(original_price - sale_price)::DECIMAL(22, 2) AS savings_total
FROM (
    SELECT *, date_trunc('month', snapshot_date)::DATE AS month_start,
        year(nullif(release_date, DATE '1970-01-01'))::INTEGER AS release_year
    FROM ${discounted_prices}
)
GROUP BY CUBE (month_start, store_id, rating_text, release_year)
HAVING count(*) > 0
