CASE
    WHEN lower(trim($value, e' \t\n\r\f' || chr(11))) IN ('1', 't', 'true', 'y', 'yes') THEN true
    WHEN lower(trim($value, e' \t\n\r\f' || chr(11))) IN ('0', 'f', 'false', 'n', 'no') THEN false
END
