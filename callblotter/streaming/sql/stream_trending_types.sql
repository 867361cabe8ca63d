WITH memberships AS (
    SELECT
        time_bucket(INTERVAL 10 MINUTE, event_time) - to_minutes(unnest(range(0, 60, 10))) AS window_start,
        original_crime_type_name
    FROM topic_calls
    WHERE original_crime_type_name IS NOT NULL AND disposition IS NOT NULL AND event_time IS NOT NULL
)
SELECT
    window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count DESC, original_crime_type_name)::INTEGER AS window_rank,
    original_crime_type_name,
    count
FROM (SELECT *, count(*) AS count FROM memberships GROUP BY ALL)
QUALIFY window_rank <= 3
