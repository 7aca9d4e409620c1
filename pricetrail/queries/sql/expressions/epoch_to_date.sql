CASE WHEN $value BETWEEN -62135596800 AND 253402300799
    THEN DATE '1970-01-01' + floor($value / 86400)::INTEGER
END
