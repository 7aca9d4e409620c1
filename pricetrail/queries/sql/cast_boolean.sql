SELECT dealid, snapshot_date, isonsale, is_on_sale FROM ${typed_deals}
