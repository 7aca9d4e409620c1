CASE WHEN regexp_full_match($value, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)[\s\v]*')
    THEN try_cast(regexp_replace($value, '^[\s\v]*([+-]?)(\d*)[\s\S]*$', '\10\2') AS INTEGER)
END
