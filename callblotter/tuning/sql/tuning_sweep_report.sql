SELECT
    query_name,
    param,
    param_value,
    count(DISTINCT run_id) AS runs,
    count(*) AS batches,
    avg(processed_rate) AS mean_rows_per_second,
    avg(trigger_ms) AS mean_trigger_ms,
    avg(1000 / nullif(processed_rate, 0)) FILTER (processed_rate > 0) AS mean_ms_per_row
FROM batch_reports JOIN tuning_runs USING (run_id)
WHERE batch_id >= 30
GROUP BY query_name, param, param_value
