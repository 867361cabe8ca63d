-- The records of the export files that are one JSON array of objects.
SELECT file_id, generate_subscripts(records, 1) - 1 AS record_index, unnest(records) AS record
FROM (
    SELECT file_id, json_extract(if(json_valid(content), content, NULL), '$[*]') AS records FROM call_files
)
WHERE len(list_filter(records, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0
