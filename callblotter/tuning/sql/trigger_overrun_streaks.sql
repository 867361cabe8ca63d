WITH overruns AS (
    SELECT run_id, batch_id, max(trigger_ms - 1000 * trigger_seconds::BIGINT) AS excess
    FROM batch_reports JOIN tuning_runs USING (run_id)
    WHERE trigger_seconds > 0
    GROUP BY run_id, batch_id
    HAVING excess > 0
)
SELECT
    run_id,
    min(batch_id) AS first_batch,
    max(batch_id) AS last_batch,
    count(*) AS batches,
    sum(excess)::BIGINT AS excess_ms
FROM (SELECT *, batch_id - row_number() OVER (PARTITION BY run_id ORDER BY batch_id) AS streak FROM overruns)
GROUP BY run_id, streak
