SELECT
    original_crime_type_name,
    count(DISTINCT (msg_partition, msg_offset)) FILTER (
        original_crime_type_name IS NOT NULL AND disposition IS NOT NULL AND event_time IS NOT NULL
    ) AS counted,
    count(*) AS joined,
    count(description) AS described
FROM topic_calls LEFT JOIN radio_codes ON disposition = disposition_code
GROUP BY original_crime_type_name
