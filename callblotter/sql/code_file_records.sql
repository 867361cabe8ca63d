-- The entries of every readable edition of the code list.
SELECT *, record ->> 'disposition_code' AS disposition_code, record ->> 'description' AS description
FROM (SELECT file_id, delivered_at, unnest(records) AS record FROM code_editions)
