SELECT * FROM api_responses WHERE http_status = 200 AND ${is_record_array: body}
