SELECT
    storeid AS store_id,
    gameid AS game_id,
    dealid AS deal_id,
    title AS game_title,
    ${to_flag: isonsale} AS is_on_sale,
    try_cast(${number_text: normalprice} AS DECIMAL(12, 2)) AS original_price,
    try_cast(${number_text: saleprice} AS DECIMAL(12, 2)) AS sale_price,
    ${to_integer: metacriticscore} AS metacritic_score,
    steamratingtext AS rating_text,
    ${to_integer: steamratingpercent} AS rating,
    try_cast(${number_text: dealrating} AS DECIMAL(4, 1)) AS deal_score,
    ${epoch_to_date: releasedate} AS release_date,
    thumb AS thumbnail_url,
    raw_deals.*
FROM raw_deals
