-- The distinct log rows that are progress reports, with their metrics. Quoted numbers don't count.
SELECT
    run_id,
    (document ->> 'batchId')::BIGINT AS batch_id,
    document ->> 'name' AS reported_name,
    iso_time(stamp) AS batch_time,
    try_cast((document -> 'numInputRows')::VARCHAR AS BIGINT) AS input_rows,
    try_cast((document -> 'inputRowsPerSecond')::VARCHAR AS DOUBLE) AS input_rate,
    try_cast((document -> 'processedRowsPerSecond')::VARCHAR AS DOUBLE) AS processed_rate,
    try_cast((document -> '$.durationMs.triggerExecution')::VARCHAR AS BIGINT) AS trigger_ms,
    list_sum(list_transform(
        json_extract(document, '$.stateOperators[*].numRowsTotal'), lambda total: try_cast(total::VARCHAR AS BIGINT)
    ))::BIGINT AS state_rows
FROM (
    SELECT run_id, if(json_valid(report), report, NULL) AS document, document ->> 'timestamp' AS stamp
    FROM (SELECT DISTINCT * FROM progress_reports)
)
WHERE json_type(document, '$.batchId') IN ('BIGINT', 'UBIGINT')
