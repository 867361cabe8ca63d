SELECT original_crime_type_name, count(*) AS count
FROM topic_calls
WHERE original_crime_type_name IS NOT NULL AND disposition IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
ORDER BY count DESC
