SELECT
    burglary.msg_partition,
    burglary.msg_offset,
    burglary.address,
    burglary.event_time AS burglary_time,
    count(*) AS trespasser_calls,
    max(trespasser.event_time) AS last_trespasser_time
FROM topic_calls AS burglary
JOIN topic_calls AS trespasser
    ON trespasser.address = burglary.address
    AND trespasser.event_time BETWEEN burglary.event_time - INTERVAL 60 MINUTE AND burglary.event_time
WHERE burglary.address <> ''
    AND burglary.original_crime_type_name = 'Burglary'
    AND trespasser.original_crime_type_name = 'Trespasser'
GROUP BY ALL
