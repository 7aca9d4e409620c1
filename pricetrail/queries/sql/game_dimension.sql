SELECT
    snapshot_date,
    info.gameid AS game_id,
    try_cast(${number_text: cheapestpriceever.price} AS DECIMAL(12, 2)) AS cheapest_price_ever,
    ${epoch_to_date: cheapestpriceever.date} AS cheapest_price_ever_date
FROM raw_games
