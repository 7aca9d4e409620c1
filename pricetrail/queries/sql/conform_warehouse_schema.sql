SELECT * REPLACE (round(deal_score)::INTEGER AS deal_score) FROM ${type_master_rows}
