WITH marked AS (
    SELECT
        address,
        event_time,
        original_crime_type_name,
        event_time > lag(event_time) OVER (PARTITION BY address ORDER BY event_time) + INTERVAL 30 MINUTE AS after_gap
    FROM topic_calls
    WHERE address <> '' AND event_time IS NOT NULL
)
SELECT
    address,
    min(event_time) AS first_call,
    max(event_time) AS last_call,
    count(*) AS messages,
    count(DISTINCT original_crime_type_name) AS types
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY address ORDER BY event_time) AS episode FROM marked)
GROUP BY address, episode
