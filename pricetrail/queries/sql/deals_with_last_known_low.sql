WITH lows AS (
    SELECT game_id, snapshot_date AS known_on, min(cheapest_price_ever) AS cheapest_price_ever
    FROM ${game_dimension}
    WHERE cheapest_price_ever IS NOT NULL
    GROUP BY ALL
)
SELECT dealid AS deal_id, gameid AS game_id, snapshot_date, cheapest_price_ever, known_on
FROM raw_deals ASOF LEFT JOIN lows ON gameid = lows.game_id AND snapshot_date >= known_on
