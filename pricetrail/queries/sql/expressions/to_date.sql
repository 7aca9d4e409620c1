CASE WHEN regexp_full_match($value, '\d{4}-\d{2}-\d{2}') AND $value >= '0001' THEN try_cast($value AS DATE) END
