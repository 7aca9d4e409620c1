SELECT DISTINCT feed_id, snapshot_date FROM ${dated_files}
