SELECT
    query_name,
    batch_id,
    count(*) AS reports,
    list(ratio ORDER BY ratio)[(count(*) + 9) // 10] AS p10_ratio,
    list(ratio ORDER BY ratio)[(count(*) + 1) // 2] AS median_ratio,
    list(ratio ORDER BY ratio)[(9 * count(*) + 9) // 10] AS p90_ratio
FROM (
    SELECT
        query_name,
        batch_id,
        processed_rate / avg(processed_rate) FILTER (batch_id >= 30) OVER (PARTITION BY run_id) AS ratio
    FROM batch_reports JOIN tuning_runs USING (run_id)
    WHERE processed_rate > 0 AND query_name IS NOT NULL
)
WHERE ratio IS NOT NULL
GROUP BY query_name, batch_id
