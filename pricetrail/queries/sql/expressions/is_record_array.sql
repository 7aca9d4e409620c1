CASE WHEN json_valid($value)
    THEN json_type($value) = 'ARRAY' AND list_has_all(['OBJECT'], json_type($value, '$[*]'))
    ELSE false
END
