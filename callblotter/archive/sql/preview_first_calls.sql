SELECT
    row_number() OVER (
        ORDER BY event_time, crime_id, original_crime_type_name, disposition, address
    )::INTEGER AS row_position,
    event_time,
    crime_id,
    original_crime_type_name,
    disposition,
    address
FROM archive_calls
QUALIFY row_position <= 100
