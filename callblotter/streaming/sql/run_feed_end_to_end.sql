SELECT 'count' AS job, NULL::TIMESTAMP AS event_time, original_crime_type_name, NULL AS description, count(*) AS n
FROM file_calls
WHERE original_crime_type_name IS NOT NULL AND disposition IS NOT NULL AND file_calls.event_time IS NOT NULL
GROUP BY original_crime_type_name
UNION ALL
SELECT 'join', event_time, original_crime_type_name, description, count(*)
FROM file_calls
LEFT JOIN (
    SELECT * FROM code_file_records
    WHERE file_id = (SELECT file_id FROM code_editions ORDER BY delivered_at DESC, file_id DESC LIMIT 1)
) ON disposition = disposition_code
GROUP BY ALL
