SELECT snapshot_date, storeid AS store_id, storename AS store_name FROM raw_stores
