-- Expects a relation store_records with one JSON object per row in its column record.
SELECT * EXCLUDE (record), record ->> 'storeID' AS storeid, record ->> 'storeName' AS storename FROM store_records
