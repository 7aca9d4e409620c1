regexp_replace(lower($value), '[^\p{L}\p{Nd}]', '', 'g')
