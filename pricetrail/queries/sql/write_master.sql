SELECT * FROM ${daily_price_fact} WHERE snapshot_date > DATE '1900-01-01'
