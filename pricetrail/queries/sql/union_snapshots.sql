SELECT * FROM ${daily_price_fact} WHERE snapshot_date > ${high_water_mark}
