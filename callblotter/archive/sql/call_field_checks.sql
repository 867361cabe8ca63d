SELECT
    agency_id,
    count(*) AS calls,
    count(*) FILTER (crime_id IS NULL OR crime_id = '') AS no_id,
    count(*) FILTER (event_time IS NULL) AS no_time,
    count(*) FILTER (iso_time(call_date)::DATE <> event_time::DATE) AS day_mismatch,
    count(*) FILTER (call_time <> strftime(event_time, '%H:%M')) AS clock_mismatch,
    count(*) FILTER (iso_time(report_date)::DATE < event_time::DATE) AS early_report,
    count(*) FILTER (iso_time(offense_date)::DATE > event_time::DATE) AS future_offense
FROM archive_calls
GROUP BY agency_id
