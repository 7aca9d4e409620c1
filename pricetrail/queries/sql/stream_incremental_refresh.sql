SELECT * FROM ${daily_price_fact}
