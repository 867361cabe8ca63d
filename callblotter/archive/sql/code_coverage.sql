SELECT
    *,
    calls * greatest(code_rows, 1) AS joined_rows,
    CASE
        WHEN code_rows = 0 THEN 'unknown' WHEN calls = 0 THEN 'unused' WHEN code_rows > 1 THEN 'multiplied' ELSE 'ok'
    END AS status
FROM (
    SELECT
        code,
        (SELECT count(*) FROM service_calls WHERE disposition = code) AS calls,
        (SELECT count(*) FROM radio_codes WHERE disposition_code = code) AS code_rows,
        (SELECT count(DISTINCT description) FROM radio_codes WHERE disposition_code = code) AS descriptions
    FROM (SELECT disposition AS code FROM service_calls UNION SELECT disposition_code FROM radio_codes)
    WHERE code IS NOT NULL
)
