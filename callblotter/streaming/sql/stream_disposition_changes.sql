SELECT
    msg_partition,
    msg_offset,
    crime_id,
    msg_timestamp AS changed_at,
    lag(disposition) OVER history AS old_disposition,
    disposition AS new_disposition
FROM topic_calls
WHERE crime_id <> ''
WINDOW history AS (PARTITION BY crime_id ORDER BY msg_timestamp, msg_partition, msg_offset)
QUALIFY row_number() OVER history > 1 AND old_disposition IS DISTINCT FROM new_disposition
