SELECT * FROM ${clean_deals} WHERE is_on_sale
