WITH candidates AS ${conform_warehouse_schema}
SELECT * FROM ${least_candidates}
