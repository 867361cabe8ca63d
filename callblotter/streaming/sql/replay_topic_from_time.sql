WITH starts AS (
    SELECT msg_partition, min(msg_offset) AS start_offset
    FROM call_messages
    WHERE msg_timestamp >= TIMESTAMP '2024-10-12 14:00:30'
    GROUP BY ALL
)
SELECT msg_partition, original_crime_type_name, start_offset, count(*) AS count
FROM topic_calls JOIN starts USING (msg_partition)
WHERE msg_offset >= start_offset
    AND original_crime_type_name IS NOT NULL AND disposition IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
