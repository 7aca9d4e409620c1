WITH requests AS (
    SELECT snapshot_date, endpoint, count(*) AS attempts, list(elapsed_ms) FILTER (elapsed_ms IS NOT NULL) AS times,
        count(*) FILTER (response_id IN (SELECT response_id FROM ${good_responses})) AS good
    FROM api_responses
    GROUP BY snapshot_date, endpoint, feed_id, run_id, params
)
SELECT
    snapshot_date,
    endpoint,
    sum(requests.attempts)::BIGINT AS attempts,
    sum(requests.attempts - good)::BIGINT AS bad_attempts,
    count(*) AS requests,
    count(*) FILTER (requests.attempts > 1) AS retried_requests,
    count(*) FILTER (good = 0) AS failed_requests,
    list_sort(flatten(list(times)))[(sum(len(times))::BIGINT * 95 + 99) // 100] AS p95_elapsed_ms
FROM requests
GROUP BY snapshot_date, endpoint
