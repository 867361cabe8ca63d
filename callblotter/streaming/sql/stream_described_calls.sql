SELECT event_time AS call_date_time, original_crime_type_name, description
FROM topic_calls LEFT JOIN radio_codes ON disposition = disposition_code
