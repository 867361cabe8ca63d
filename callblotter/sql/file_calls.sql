-- Each export record with its call fields and event time.
SELECT *, iso_time(call_date_time) AS event_time
FROM (
    SELECT
        file_id,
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
)
