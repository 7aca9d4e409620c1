WITH requested AS (
    SELECT feed_id, run_id, response_id IN (SELECT response_id FROM ${good_responses}) AS good,
        unnest(list_distinct(string_split(regexp_extract(params, '(?:^|&)ids=([^&]*)', 1), ','))) AS game_id
    FROM api_responses
    WHERE endpoint = 'games'
),
delivered AS (
    SELECT feed_id, run_id, record ->> '$.info.gameID' AS game_id FROM ${response_records} WHERE endpoint = 'games'
)
SELECT feed_id, run_id, game_id, count(*) AS attempts,
    CASE WHEN bool_or(good) THEN 'omitted' ELSE 'request_failed' END AS reason
FROM requested ANTI JOIN delivered USING (feed_id, run_id, game_id)
WHERE game_id <> ''
GROUP BY ALL
