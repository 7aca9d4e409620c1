SELECT * FROM ${append_to_history}
