SELECT * EXCLUDE (body, records), unnest(records) AS record, generate_subscripts(records, 1)::INTEGER - 1 AS record_no
FROM (SELECT *, json_extract(body, '$[*]') AS records FROM ${good_responses})
