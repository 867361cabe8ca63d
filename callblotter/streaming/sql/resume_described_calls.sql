SELECT
    msg_partition,
    msg_offset,
    if(msg_timestamp < TIMESTAMP '2024-09-16', 1, 2) AS run_number,
    event_time AS call_date_time,
    original_crime_type_name,
    description
FROM topic_calls LEFT JOIN radio_codes ON disposition = disposition_code
