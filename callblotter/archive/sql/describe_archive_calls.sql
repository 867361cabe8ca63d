SELECT
    crime_id,
    date_trunc('month', event_time)::DATE AS call_month,
    event_time AS call_date_time,
    original_crime_type_name,
    description
FROM archive_calls LEFT JOIN radio_codes ON disposition = disposition_code
