SELECT date_trunc('hour', event_time) AS window_start, original_crime_type_name, description, count(*) AS count
FROM topic_calls LEFT JOIN radio_codes ON disposition = disposition_code
WHERE event_time IS NOT NULL
GROUP BY ALL
