SELECT
    *,
    sum(calls) OVER (history RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7 AS mean_7_days,
    sum(calls) OVER history::BIGINT AS running_total
FROM (SELECT original_crime_type_name, event_time::DATE AS call_day, count(*) AS calls FROM archive_calls GROUP BY ALL)
WHERE call_day IS NOT NULL AND original_crime_type_name IS NOT NULL
WINDOW history AS (PARTITION BY original_crime_type_name ORDER BY call_day)
