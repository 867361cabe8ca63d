WITH fields AS (
    SELECT record, unnest(list_distinct(json_keys(record))) AS column_name FROM call_file_records
), listed AS (
    SELECT 'original_crime_type_name' AS column_name, original_crime_type_name AS item FROM file_calls
    UNION
    SELECT 'address_type', address_type FROM file_calls
)
SELECT 'non_null' AS metric, column_name, NULL::VARCHAR AS item, count(record ->> ('/' || column_name)) AS n
FROM fields
GROUP BY column_name
UNION ALL
SELECT 'min', 'call_date', min(call_date), NULL FROM file_calls
UNION ALL
SELECT 'max', 'call_date', max(call_date), NULL FROM file_calls
UNION ALL
SELECT 'value', column_name, item, NULL FROM listed
UNION ALL
SELECT 'distinct', field, NULL, (SELECT count(*) FROM listed WHERE column_name = field)
FROM (VALUES ('original_crime_type_name'), ('address_type')) AS wanted (field)
UNION ALL
SELECT 'frequency', 'original_crime_type_name', original_crime_type_name, count(*)
FROM file_calls
WHERE original_crime_type_name IS NOT NULL
GROUP BY original_crime_type_name
