WITH sized AS (
    SELECT *, CASE
        WHEN json_type(document) = 'ARRAY'
            AND len(list_filter(json_type(document, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
        THEN json_array_length(document)::BIGINT
    END AS records
    FROM (SELECT *, if(json_valid(content), content, NULL) AS document FROM call_files)
),
compared AS (
    SELECT *, CASE
        WHEN records > 0
        THEN nullif(first_value(file_id) OVER (PARTITION BY content ORDER BY delivered_at, file_id), file_id)
    END AS repeat_of
    FROM sized
)
SELECT
    file_id, file_name, delivered_at,
    CASE
        WHEN records IS NULL THEN 'unreadable'
        WHEN records = 0 THEN 'empty'
        WHEN repeat_of IS NOT NULL THEN 'repeat'
        ELSE 'new'
    END AS status,
    records, repeat_of
FROM compared
