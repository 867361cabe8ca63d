-- The archive with each call's event time.
SELECT *, iso_time(call_date_time) AS event_time FROM service_calls
