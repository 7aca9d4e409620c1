SELECT feed_id, object_key, snapshot_date, entity FROM ${dated_files}
