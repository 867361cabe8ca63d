SELECT * EXCLUDE (event_time) FROM file_calls
