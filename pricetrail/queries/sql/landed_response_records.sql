WITH answers AS (
    SELECT feed_id, snapshot_date, endpoint, run_id,
        max(response_id) FILTER (response_id IN (SELECT response_id FROM ${good_responses})) AS response_id
    FROM api_responses
    GROUP BY feed_id, snapshot_date, endpoint, run_id, params
),
complete AS (
    SELECT * FROM answers
    QUALIFY bool_and(response_id IS NOT NULL) OVER (PARTITION BY feed_id, snapshot_date, endpoint, run_id)
),
latest AS (
    SELECT * FROM complete QUALIFY run_id = max(run_id) OVER (PARTITION BY feed_id, snapshot_date, endpoint)
)
SELECT feed_id, snapshot_date, endpoint, response_id, record_no,
    CASE endpoint
        WHEN 'deals' THEN record ->> 'dealID'
        WHEN 'games' THEN record ->> '$.info.gameID'
        WHEN 'stores' THEN record ->> 'storeID'
    END AS record_id,
    record::VARCHAR AS record_json
FROM ${response_records} SEMI JOIN latest USING (response_id)
