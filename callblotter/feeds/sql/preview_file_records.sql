SELECT
    'calls' AS source,
    (row_number() OVER (ORDER BY file_id, record_index))::INTEGER AS row_position,
    file_id,
    record_index::INTEGER AS record_index,
    record ->> 'crime_id' AS crime_id,
    record ->> 'original_crime_type_name' AS original_crime_type_name,
    record ->> 'report_date' AS report_date,
    record ->> 'call_date' AS call_date,
    record ->> 'offense_date' AS offense_date,
    record ->> 'call_time' AS call_time,
    record ->> 'call_date_time' AS call_date_time,
    record ->> 'disposition' AS disposition,
    record ->> 'address' AS address,
    record ->> 'city' AS city,
    record ->> 'state' AS state,
    record ->> 'agency_id' AS agency_id,
    record ->> 'address_type' AS address_type,
    record ->> 'common_location' AS common_location
FROM call_file_records
QUALIFY row_position <= 5
UNION ALL BY NAME
SELECT
    'codes' AS source,
    (row_number() OVER (ORDER BY file_id, record_index))::INTEGER AS row_position,
    file_id,
    record_index::INTEGER AS record_index,
    record ->> 'disposition_code' AS disposition_code,
    record ->> 'description' AS description
FROM (SELECT file_id, generate_subscripts(records, 1) - 1 AS record_index, unnest(records) AS record FROM code_editions)
QUALIFY row_position <= 100
