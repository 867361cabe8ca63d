SELECT DISTINCT * EXCLUDE (msg_partition, msg_offset, msg_timestamp, msg_value, object_text, event_time)
FROM topic_calls
WHERE crime_id IS NOT NULL
