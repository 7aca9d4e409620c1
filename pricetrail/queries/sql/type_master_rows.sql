SELECT
    file_path,
    store_id,
    game_id,
    deal_id,
    game_title,
    ${to_flag: is_on_sale} AS is_on_sale,
    try_cast(${number_text: original_price} AS DECIMAL(12, 2)) AS original_price,
    try_cast(${number_text: sale_price} AS DECIMAL(12, 2)) AS sale_price,
    ${to_integer: metacritic_score} AS metacritic_score,
    rating_text,
    ${to_integer: rating} AS rating,
    try_cast(${number_text: deal_score} AS DECIMAL(4, 1)) AS deal_score,
    ${to_date: release_date} AS release_date,
    thumbnail_url,
    try_cast(${number_text: cheapest_price_ever} AS DECIMAL(12, 2)) AS cheapest_price_ever,
    ${to_date: cheapest_price_ever_date} AS cheapest_price_ever_date,
    store_name,
    ${to_date: snapshot_date} AS snapshot_date
FROM master_rows
