WITH pages AS (
    SELECT try_cast(regexp_extract(params, '(?:^|&)pageNumber=(\d{1,9})(?:&|$)', 1) AS INTEGER) AS page_number,
        max(response_id) AS response_id
    FROM ${good_responses}
    WHERE endpoint = 'deals'
    GROUP BY feed_id, run_id, page_number
),
deal_records AS (SELECT * FROM ${response_records} JOIN pages USING (response_id) WHERE page_number IS NOT NULL),
raw_deals AS ${decoded_deals}
SELECT feed_id, run_id, page_number, record_no, deal_id, game_id, store_id, sale_price, deal_score,
    deal_id IS NOT NULL
        AND row_number() OVER (PARTITION BY feed_id, run_id, deal_id ORDER BY page_number, record_no) > 1
        AS seen_before
FROM ${typed_deals}
