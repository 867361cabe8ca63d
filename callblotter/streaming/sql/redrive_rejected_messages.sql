WITH rejected AS (
    SELECT msg_partition, msg_offset, object_text, list_sort(json_keys(object_text)) AS keys
    FROM topic_calls
    WHERE original_crime_type_name IS NULL OR disposition IS NULL OR event_time IS NULL
),
in_any_case AS (
    SELECT
        msg_partition,
        msg_offset,
        list_transform(
            ['original_crime_type_name', 'disposition', 'call_date_time', 'call_date', 'call_time'],
            lambda field: object_text ->> if(
                field IN keys, field, list_filter(keys, lambda key: lower(key) = field AND strlen(key) = strlen(field))[1]
            )
        ) AS found,
        found[1] AS original_crime_type_name,
        found[2] AS disposition,
        found[3] AS given_time,
        found[4] AS given_date,
        if(regexp_full_match(found[5], '([01]\d|2[0-3]):[0-5]\d'), found[5] || ':00', NULL)::TIME AS clock
    FROM rejected
)
SELECT
    msg_partition,
    msg_offset,
    original_crime_type_name,
    disposition,
    coalesce(iso_time(given_time), iso_time(given_date)::DATE + clock) AS event_time,
    original_crime_type_name IS NOT NULL AND disposition IS NOT NULL AND event_time IS NOT NULL AS repaired
FROM in_any_case
