SELECT original_crime_type_name, count(*) AS count
FROM archive_calls
WHERE original_crime_type_name IS NOT NULL AND disposition IS NOT NULL AND event_time IS NOT NULL
GROUP BY original_crime_type_name
ORDER BY count DESC
