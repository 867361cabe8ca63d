SELECT
    msg_partition,
    msg_offset,
    CASE
        WHEN msg_value IS NULL THEN 'missing'
        WHEN json_text IS NULL THEN 'invalid'
        WHEN json_type(json_text) = 'VARCHAR' THEN 'string'
        WHEN json_type(json_text) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(json_text))
    END AS kind,
    len(list_distinct(json_keys(object_text)))::INTEGER AS key_count,
    json_text AS content
FROM message_texts
