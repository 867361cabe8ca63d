WITH medians AS (
    SELECT query_name, param, param_value, list(processed_rate ORDER BY processed_rate)[(count(*) + 1) // 2] AS rate
    FROM batch_reports JOIN tuning_runs USING (run_id)
    WHERE batch_id >= 30 AND processed_rate > 0
        AND query_name IS NOT NULL AND param IS NOT NULL AND param_value IS NOT NULL
    GROUP BY query_name, param, param_value
)
SELECT
    query_name,
    param,
    count(*) AS values_tried,
    first(param_value ORDER BY rate DESC, param_value) AS best_value,
    max(rate) AS best_rate,
    first(param_value ORDER BY rate, param_value) AS worst_value,
    min(rate) AS worst_rate,
    best_rate / worst_rate AS gain
FROM medians
GROUP BY query_name, param
