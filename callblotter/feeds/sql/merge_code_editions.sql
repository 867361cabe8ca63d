WITH entries AS (
    SELECT file_id, delivered_at, disposition_code, description FROM code_file_records
    UNION ALL
    SELECT NULL, NULL, disposition_code, description FROM radio_codes
)
SELECT
    disposition_code,
    description,
    file_id,
    file_id IS DISTINCT FROM (SELECT file_id FROM code_editions ORDER BY delivered_at DESC, file_id DESC LIMIT 1) AS retired
FROM entries
WHERE disposition_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY disposition_code ORDER BY delivered_at DESC, file_id DESC, description) = 1
