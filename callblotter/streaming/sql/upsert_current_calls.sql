WITH versions AS (
    SELECT * EXCLUDE (msg_value, object_text, event_time), 'topic' AS origin FROM topic_calls
    UNION ALL BY NAME
    SELECT *, 'archive' AS origin FROM service_calls
)
SELECT * EXCLUDE (msg_partition, msg_offset, msg_timestamp)
FROM versions
WHERE crime_id <> ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY crime_id
    ORDER BY
        msg_timestamp DESC, msg_partition DESC, msg_offset DESC, report_date DESC,
        original_crime_type_name DESC, call_date DESC, offense_date DESC, call_time DESC, call_date_time DESC,
        disposition DESC, address DESC, city DESC, state DESC, agency_id DESC, address_type DESC, common_location DESC
)
