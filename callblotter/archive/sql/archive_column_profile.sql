SELECT
    column_name,
    count(*) AS total_rows,
    count(item) AS non_null,
    count(DISTINCT item) + bool_or(item IS NULL)::BIGINT AS distinct_values,
    min(item) AS min_value,
    max(item) AS max_value
FROM service_calls UNPIVOT INCLUDE NULLS (item FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
