SELECT
    event_time::DATE::TIMESTAMP AS window_start,
    (event_time::DATE + 1)::TIMESTAMP AS window_end,
    disposition,
    count(*) AS count
FROM topic_calls
WHERE original_crime_type_name = 'Trespasser' AND disposition IN ('HAN', 'ARR') AND event_time IS NOT NULL
GROUP BY ALL
