SELECT COLUMNS(*)::VARCHAR FROM ${daily_price_fact}
