SELECT event_time::DATE AS call_day, original_crime_type_name, disposition, count(*) AS calls
FROM (
    SELECT * FROM topic_calls
    WHERE crime_id <> ''
    QUALIFY row_number() OVER (PARTITION BY crime_id ORDER BY (msg_timestamp, msg_partition, msg_offset) DESC) = 1
)
WHERE event_time IS NOT NULL AND original_crime_type_name IS NOT NULL AND disposition IS NOT NULL
GROUP BY ALL
