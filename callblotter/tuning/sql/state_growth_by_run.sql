SELECT
    run_id, query_name,
    count(*) AS batches,
    min(state_rows) AS min_state_rows,
    max(state_rows) AS max_state_rows,
    CASE WHEN min(batch_id) < max(batch_id) THEN regr_slope(state_rows, batch_id) END AS rows_per_batch,
    rows_per_batch * 86400 / nullif(max(trigger_seconds), 0) AS rows_per_day
FROM batch_reports JOIN tuning_runs USING (run_id)
WHERE batch_id >= 30 AND state_rows IS NOT NULL
GROUP BY run_id, query_name
