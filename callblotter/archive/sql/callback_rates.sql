WITH waits AS (
    SELECT
        disposition,
        epoch_us(min(event_time) OVER (
            PARTITION BY address, original_crime_type_name
            ORDER BY event_time
            RANGE BETWEEN CURRENT ROW AND INTERVAL 24 HOUR FOLLOWING EXCLUDE GROUP
        )) - epoch_us(event_time) AS wait_micros
    FROM archive_calls
    WHERE event_time IS NOT NULL AND original_crime_type_name IS NOT NULL AND address <> ''
)
SELECT
    disposition,
    count(*) AS calls,
    count(wait_micros) AS called_back,
    called_back / calls AS callback_rate,
    avg(wait_micros) / 60e6 AS mean_wait_minutes
FROM waits
GROUP BY disposition
