WITH deal_records AS (SELECT response_id, record FROM ${response_records} WHERE endpoint = 'deals')
SELECT * FROM ${decoded_deals}
