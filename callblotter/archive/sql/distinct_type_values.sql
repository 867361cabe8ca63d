SELECT
    'original_crime_type_name' AS column_name,
    original_crime_type_name AS item,
    min(call_date) AS first_call_date,
    max(call_date) AS last_call_date
FROM service_calls
GROUP BY item
UNION ALL
SELECT 'address_type', address_type, min(call_date), max(call_date) FROM service_calls GROUP BY address_type
