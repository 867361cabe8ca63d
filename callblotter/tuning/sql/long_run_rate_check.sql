SELECT
    run_id,
    count(*) AS batches,
    avg(input_rows / input_rate) AS mean_reading_seconds,
    mean_reading_seconds / trigger_seconds AS interval_ratio,
    avg(processed_rate * trigger_ms / 1000 / input_rows) AS rows_ratio
FROM batch_reports JOIN tuning_runs USING (run_id)
WHERE batch_id >= 30 AND input_rows > 0 AND input_rate > 0 AND trigger_seconds > 0
GROUP BY run_id, trigger_seconds
