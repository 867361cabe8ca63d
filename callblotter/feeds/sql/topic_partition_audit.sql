WITH neighbours AS (
    SELECT *, lag(msg_offset) OVER log AS offset_before, lag(msg_timestamp) OVER log AS stamp_before
    FROM call_messages
    WINDOW log AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
SELECT
    msg_partition,
    count(*) AS messages,
    count(*) / (SELECT count(*) FROM call_messages) AS share,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    count(*) FILTER (msg_offset > offset_before + 1) AS gaps,
    count(*) FILTER (msg_timestamp < stamp_before) AS stamp_reversals,
    last_offset - first_offset + 1 - messages AS missing_offsets,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM neighbours
GROUP BY msg_partition
