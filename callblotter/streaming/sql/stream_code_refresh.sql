WITH calls AS (
    SELECT
        msg_partition,
        msg_offset,
        disposition,
        (
            SELECT file_id FROM code_editions
            WHERE delivered_at <= msg_timestamp
            ORDER BY delivered_at DESC, file_id DESC
            LIMIT 1
        ) AS file_id
    FROM topic_calls
), entries AS (
    SELECT file_id, disposition_code, description FROM code_file_records
    UNION ALL
    SELECT NULL, disposition_code, description FROM radio_codes
)
SELECT calls.*, description
FROM calls LEFT JOIN entries ON calls.file_id IS NOT DISTINCT FROM entries.file_id AND disposition = disposition_code
