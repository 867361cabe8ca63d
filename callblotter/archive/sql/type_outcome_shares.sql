SELECT
    original_crime_type_name,
    disposition,
    (SELECT min(description) FROM radio_codes WHERE disposition_code = disposition) AS description,
    calls,
    calls / sum(calls) OVER (PARTITION BY original_crime_type_name) AS share,
    share / (sum(calls) OVER (PARTITION BY disposition) / sum(calls) OVER ()) AS lift
FROM (SELECT original_crime_type_name, disposition, count(*) AS calls FROM service_calls GROUP BY ALL)
WHERE original_crime_type_name IS NOT NULL AND disposition IS NOT NULL
