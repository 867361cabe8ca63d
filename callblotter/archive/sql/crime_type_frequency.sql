SELECT
    original_crime_type_name,
    count(*) AS count,
    count(*) / sum(count(*)) OVER () AS share,
    rank() OVER (ORDER BY count(*) DESC) AS type_rank,
    sum(count(*)) OVER (ORDER BY count(*) DESC) / sum(count(*)) OVER () AS cumulative_share
FROM service_calls
WHERE original_crime_type_name IS NOT NULL
GROUP BY original_crime_type_name
ORDER BY count DESC
