WITH sized AS (
    SELECT file_id, record, count(*) OVER (PARTITION BY file_id) AS records FROM code_file_records
)
SELECT file_id, column_name, records, count(record ->> ('/' || column_name)) AS non_null
FROM (SELECT *, unnest(list_distinct(json_keys(record))) AS column_name FROM sized)
GROUP BY file_id, column_name, records
