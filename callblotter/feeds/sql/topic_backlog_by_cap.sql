WITH slots AS (
    SELECT msg_timestamp::DATE AS arrival_day, floor(epoch(msg_timestamp) / 30)::BIGINT AS slot, count(*) AS sent
    FROM call_messages
    GROUP BY ALL
),
surpluses AS (
    SELECT *, sum(sent) OVER (PARTITION BY cap ORDER BY slot) - cap * slot AS surplus
    FROM (SELECT *, unnest([10, 200, 2000, 5000])::BIGINT AS cap FROM slots)
),
queues AS (
    SELECT *, greatest(surplus - min(surplus - sent + cap) OVER (PARTITION BY cap ORDER BY slot), 0) AS waiting
    FROM surpluses
)
SELECT
    arrival_day, cap,
    sum(sent)::BIGINT AS messages,
    sum(least(sent, waiting))::BIGINT AS delayed_messages,
    max(waiting)::BIGINT AS peak_backlog,
    ceil(max(waiting) / cap)::BIGINT * 30 AS peak_wait_seconds
FROM queues
GROUP BY arrival_day, cap
