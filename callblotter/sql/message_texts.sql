-- Each message with its text if that is valid JSON, and again if it is an object.
SELECT *, CASE WHEN json_type(json_text) = 'OBJECT' THEN json_text END AS object_text
FROM (
    SELECT *, CASE WHEN json_valid(try(decode(msg_value))) THEN try(decode(msg_value)) END AS json_text
    FROM call_messages
)
