WITH busy_minutes AS (
    SELECT date_trunc('minute', msg_timestamp) AS minute_start, count(*) AS messages FROM call_messages GROUP BY ALL
), gaps AS (
    SELECT *, lag(minute_start) OVER (ORDER BY minute_start) + INTERVAL 1 MINUTE AS silent_from FROM busy_minutes
)
SELECT
    silent_from,
    minute_start AS silent_until,
    date_diff('minute', silent_from, minute_start) AS minutes,
    messages AS messages_after
FROM gaps
WHERE minutes >= 60
