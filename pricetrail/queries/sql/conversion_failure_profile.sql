WITH counted AS (
    SELECT *, count(*) AS n
    FROM (SELECT snapshot_date, unnest(outcomes, recursive := true) FROM ${deal_field_outcomes})
    GROUP BY ALL
)
SELECT
    snapshot_date,
    field_name,
    sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (raw IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (raw IS NOT NULL AND lost), 0)::BIGINT AS failed_count,
    first(raw ORDER BY n DESC, raw) FILTER (raw IS NOT NULL AND lost) AS commonest_failure
FROM counted
GROUP BY ALL
