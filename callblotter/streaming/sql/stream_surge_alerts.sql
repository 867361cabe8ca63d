WITH history AS (
    SELECT * FROM archive_calls WHERE original_crime_type_name IS NOT NULL AND event_time IS NOT NULL
), usual AS (
    SELECT original_crime_type_name AS usual_type, hour(event_time) AS usual_hour, count(*) AS calls
    FROM history
    GROUP BY ALL
), hours AS (
    SELECT date_trunc('hour', event_time) AS window_start, original_crime_type_name, count(*) AS count
    FROM topic_calls
    WHERE original_crime_type_name IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT hours.*, coalesce(calls / (SELECT count(DISTINCT event_time::DATE) FROM history), 0) AS expected
    FROM hours LEFT JOIN usual ON usual_type = original_crime_type_name AND usual_hour = hour(window_start)
)
SELECT * FROM compared WHERE count >= 3 AND count > expected + 4 * sqrt(expected)
