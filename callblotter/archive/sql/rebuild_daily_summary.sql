SELECT
    event_time::DATE AS call_day,
    original_crime_type_name,
    disposition,
    count(*) AS count,
    count(DISTINCT crime_id) AS distinct_calls
FROM archive_calls
WHERE original_crime_type_name IS NOT NULL AND disposition IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
