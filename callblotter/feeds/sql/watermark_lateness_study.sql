WITH arrivals AS (
    SELECT
        msg_timestamp::DATE AS arrival_day,
        event_time,
        max(event_time) OVER (
            ORDER BY msg_timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
        ) AS frontier
    FROM topic_calls
    WHERE event_time IS NOT NULL
)
SELECT
    arrival_day,
    delay_minutes,
    count(*) AS messages,
    count(*) FILTER (frontier > event_time + to_minutes(delay_minutes)) AS late,
    late / messages AS late_share
FROM (SELECT *, unnest([1, 10, 60]) AS delay_minutes FROM arrivals)
GROUP BY arrival_day, delay_minutes
