SELECT
    original_crime_type_name,
    count(*) FILTER (msg_timestamp < TIMESTAMP '2024-09-16') AS count_at_stop,
    count(*) AS count
FROM topic_calls
WHERE original_crime_type_name IS NOT NULL AND disposition IS NOT NULL AND event_time IS NOT NULL
GROUP BY original_crime_type_name
