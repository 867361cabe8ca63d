SELECT hour(event_time)::INTEGER AS hour_of_day, disposition, count(*) AS count
FROM topic_calls
WHERE original_crime_type_name = 'Burglary' AND disposition IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
