SELECT deal_id, snapshot_date, deal_score
FROM ${discounted_prices}
WHERE snapshot_date > (SELECT max(snapshot_date) - 14 FROM warehouse_prices)
