WITH judged AS (
    SELECT
        *,
        CASE
            WHEN max_offsets_per_trigger IS NULL OR input_rows IS NULL THEN 'unknown'
            WHEN input_rows >= 0.99 * max_offsets_per_trigger THEN 'cap'
            ELSE 'source'
        END AS limited_by
    FROM batch_reports LEFT JOIN tuning_runs USING (run_id)
)
SELECT
    run_id,
    limited_by,
    count(*) AS batches,
    avg(input_rows) AS mean_rows,
    CASE limited_by
        WHEN 'cap' THEN max_offsets_per_trigger WHEN 'source' THEN producer_rate * trigger_seconds
    END AS expected_rows
FROM judged
GROUP BY ALL
