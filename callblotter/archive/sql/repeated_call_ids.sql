WITH differing AS (
    SELECT crime_id, column_name
    FROM service_calls UNPIVOT INCLUDE NULLS (item FOR column_name IN (COLUMNS(* EXCLUDE (crime_id))))
    GROUP BY crime_id, column_name
    HAVING count(DISTINCT [item]) > 1
), listed AS (
    SELECT crime_id, string_agg(column_name, ',' ORDER BY position) AS names
    FROM differing JOIN (SELECT column_name, row_number() OVER () AS position FROM (DESCRIBE service_calls))
        USING (column_name)
    GROUP BY crime_id
)
SELECT crime_id, sum(n)::BIGINT AS copies, count(*) AS versions, coalesce(names, '') AS differing_columns
FROM (SELECT *, count(*) AS n FROM service_calls GROUP BY ALL) LEFT JOIN listed USING (crime_id)
WHERE crime_id IS NOT NULL
GROUP BY crime_id, names
HAVING copies > 1
