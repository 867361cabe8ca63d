SELECT
    call_day,
    row_number() OVER (PARTITION BY call_day ORDER BY calls DESC, original_crime_type_name)::INTEGER AS day_rank,
    original_crime_type_name,
    calls,
    calls / sum(calls) OVER (PARTITION BY call_day) AS share
FROM (SELECT event_time::DATE AS call_day, original_crime_type_name, count(*) AS calls FROM archive_calls GROUP BY ALL)
WHERE call_day IS NOT NULL AND original_crime_type_name IS NOT NULL
QUALIFY day_rank <= 5
