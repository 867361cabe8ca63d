SELECT
    msg_partition,
    msg_offset,
    CASE
        WHEN msg_value IS NULL THEN 'no_value'
        WHEN object_text IS NULL THEN 'not_object'
        WHEN original_crime_type_name IS NULL THEN 'no_type'
        WHEN disposition IS NULL THEN 'no_disposition'
        WHEN call_date_time IS NULL THEN 'no_time'
        WHEN event_time IS NULL THEN 'bad_time'
    END AS reason,
    octet_length(msg_value) AS value_bytes
FROM topic_calls
WHERE reason IS NOT NULL
