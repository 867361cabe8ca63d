WITH delays AS (
    SELECT original_crime_type_name, (iso_time(report_date)::DATE - iso_time(offense_date)::DATE)::INTEGER AS delay
    FROM service_calls
)
SELECT
    original_crime_type_name,
    count(*) AS calls,
    avg(delay) AS mean_days,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_days,
    list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_days,
    max(delay) AS max_days
FROM delays
WHERE original_crime_type_name IS NOT NULL AND delay >= 0
GROUP BY original_crime_type_name
