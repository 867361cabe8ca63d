-- Each message with its call fields and event time.
SELECT *, iso_time(call_date_time) AS event_time
FROM (
    SELECT
        msg_partition, msg_offset, msg_timestamp, msg_value, object_text,
        object_text ->> 'crime_id' AS crime_id,
        object_text ->> 'original_crime_type_name' AS original_crime_type_name,
        object_text ->> 'report_date' AS report_date,
        object_text ->> 'call_date' AS call_date,
        object_text ->> 'offense_date' AS offense_date,
        object_text ->> 'call_time' AS call_time,
        object_text ->> 'call_date_time' AS call_date_time,
        object_text ->> 'disposition' AS disposition,
        object_text ->> 'address' AS address,
        object_text ->> 'city' AS city,
        object_text ->> 'state' AS state,
        object_text ->> 'agency_id' AS agency_id,
        object_text ->> 'address_type' AS address_type,
        object_text ->> 'common_location' AS common_location
    FROM message_texts
)
