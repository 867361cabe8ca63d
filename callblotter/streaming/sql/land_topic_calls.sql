SELECT * EXCLUDE (msg_timestamp, msg_value, object_text), event_time::DATE AS call_day FROM topic_calls
