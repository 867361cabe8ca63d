SELECT event_time::DATE AS call_day, original_crime_type_name, count(*) AS count
FROM file_calls
WHERE file_id IN (SELECT min(file_id) FROM call_files GROUP BY content)
    AND original_crime_type_name IS NOT NULL AND disposition IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
