WITH monthly AS (
    SELECT date_trunc('month', event_time)::DATE AS call_month, original_crime_type_name, count(*) AS now
    FROM archive_calls
    WHERE event_time IS NOT NULL AND original_crime_type_name IS NOT NULL
    GROUP BY ALL
), shifted AS (
    SELECT (call_month + INTERVAL 1 MONTH)::DATE AS call_month, original_crime_type_name, now AS earlier FROM monthly
)
SELECT
    call_month,
    original_crime_type_name,
    coalesce(now, 0) AS calls,
    coalesce(earlier, 0) AS previous_calls,
    calls - previous_calls AS change,
    change / earlier AS growth
FROM monthly FULL JOIN shifted USING (call_month, original_crime_type_name)
WHERE call_month IN (SELECT call_month FROM monthly)
