WITH deal_records AS (SELECT feed_id, snapshot_date, record FROM ${file_records} WHERE entity = 'deals')
SELECT * FROM ${decoded_deals}
