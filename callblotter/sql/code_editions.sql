-- The code files that are one JSON array of objects.
SELECT file_id, delivered_at, json_extract(document, '$[*]') AS records
FROM (SELECT *, if(json_valid(content), content, NULL) AS document FROM code_files)
WHERE json_type(document) = 'ARRAY'
    AND len(list_filter(json_type(document, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
