SELECT * RENAME (reported_name AS query_name) FROM batch_reports
