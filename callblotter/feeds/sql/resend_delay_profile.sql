WITH resends AS (
    SELECT epoch(msg_timestamp - first_value(msg_timestamp) OVER sendings) AS seconds
    FROM topic_calls
    WHERE crime_id IS NOT NULL
    WINDOW sendings AS (
        PARTITION BY
            crime_id, original_crime_type_name, report_date, call_date, offense_date, call_time, call_date_time,
            disposition, address, city, state, agency_id, address_type, common_location
        ORDER BY msg_timestamp
    )
    QUALIFY row_number() OVER sendings > 1
)
SELECT
    horizon_minutes,
    count(*) AS resends,
    count(*) FILTER (seconds <= 60 * horizon_minutes) AS caught,
    caught / count(*) AS caught_share
FROM (SELECT seconds, unnest([1, 60, 1440]) AS horizon_minutes FROM resends)
GROUP BY horizon_minutes
