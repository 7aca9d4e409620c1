SELECT dealid, snapshot_date, normalprice, saleprice, dealrating, original_price, sale_price, deal_score
FROM ${typed_deals}
