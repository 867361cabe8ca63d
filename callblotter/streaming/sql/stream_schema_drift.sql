WITH objects AS (
    SELECT
        msg_timestamp::DATE AS arrival_day,
        object_text,
        json_keys(object_text) AS found,
        (SELECT list(column_name) FROM (DESCRIBE service_calls)) AS expected
    FROM message_texts
    WHERE object_text IS NOT NULL
), issues AS (
    SELECT
        arrival_day,
        field_name,
        CASE
            WHEN NOT list_contains(expected, field_name) THEN 'unknown'
            WHEN NOT list_contains(found, field_name) THEN 'absent'
            WHEN json_type(object_text, '/' || field_name) NOT IN ('VARCHAR', 'NULL') THEN 'not_text'
        END AS issue
    FROM (SELECT *, unnest(list_distinct(found || expected)) AS field_name FROM objects)
)
SELECT *, count(*) AS messages FROM issues WHERE issue IS NOT NULL GROUP BY ALL
