WITH occurrences AS (
    SELECT * EXCLUDE (file_id, event_time), 'file' AS side FROM file_calls
    UNION ALL
    SELECT * EXCLUDE (msg_partition, msg_offset, msg_timestamp, msg_value, object_text, event_time), 'topic'
    FROM topic_calls
), versions AS (
    SELECT * EXCLUDE (side), count(*) FILTER (side = 'file') AS filed, count(*) FILTER (side = 'topic') AS sent
    FROM occurrences
    WHERE crime_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    crime_id,
    sum(filed)::BIGINT AS file_records,
    sum(sent)::BIGINT AS messages,
    CASE
        WHEN sum(sent) = 0 THEN 'lost'
        WHEN sum(filed) = 0 THEN 'unexpected'
        WHEN min(least(filed, sent)) = 0 THEN 'changed'
        WHEN bool_or(filed <> sent) THEN 'repeated'
        ELSE 'same'
    END AS status
FROM versions
GROUP BY crime_id
