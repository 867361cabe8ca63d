WITH fields AS (
    SELECT file_id, field_name, json_type(record, '/' || field_name) AS json_kind
    FROM (SELECT *, unnest(list_distinct(json_keys(record))) AS field_name FROM call_file_records)
)
SELECT
    field_name,
    CASE
        WHEN json_kind = 'VARCHAR' THEN 'string'
        WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_kind)
    END AS kind,
    count(*) AS records,
    count(DISTINCT file_id) AS files,
    field_name IN (SELECT column_name FROM (DESCRIBE service_calls)) AS in_schema
FROM fields
GROUP BY field_name, kind
