WITH busy AS (
    SELECT
        agency_id,
        (isodow(event_time) - 1) * 24 + hour(event_time) AS slot,
        count(*) AS n,
        count(*) FILTER (disposition = 'ARR') AS arrested
    FROM archive_calls
    WHERE event_time IS NOT NULL
    GROUP BY agency_id, slot
), grid AS (
    SELECT agency_id, unnest(range(168)) AS slot FROM (SELECT DISTINCT agency_id FROM busy)
)
SELECT
    grid.agency_id,
    (grid.slot // 24 + 1)::INTEGER AS weekday,
    (grid.slot % 24)::INTEGER AS hour_of_day,
    coalesce(n, 0) AS calls,
    coalesce(arrested, 0) AS arrests,
    calls / sum(n) OVER (PARTITION BY grid.agency_id) AS share
FROM grid LEFT JOIN busy ON grid.agency_id IS NOT DISTINCT FROM busy.agency_id AND grid.slot = busy.slot
