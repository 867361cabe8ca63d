SELECT
    slot::DATE AS arrival_day,
    sum(sent)::BIGINT AS messages,
    count(*) AS busy_slots,
    count(*) FILTER (sent > 2000) AS slots_over_cap,
    first(slot ORDER BY sent DESC, slot) AS peak_start,
    max(sent) AS peak_messages,
    max(sent) / 30 AS peak_per_second
FROM (SELECT time_bucket(INTERVAL 30 SECOND, msg_timestamp) AS slot, count(*) AS sent FROM call_messages GROUP BY ALL)
GROUP BY arrival_day
