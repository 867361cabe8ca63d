WITH items AS (
    SELECT DISTINCT address, event_time::DATE AS call_day, original_crime_type_name AS type
    FROM archive_calls
    WHERE event_time IS NOT NULL AND original_crime_type_name IS NOT NULL AND address <> ''
), supported AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY type) AS support,
        (SELECT count(DISTINCT (address, call_day)) FROM items) AS all_baskets
    FROM items
)
SELECT
    a.type AS type_a,
    b.type AS type_b,
    count(*) AS baskets,
    a.support AS baskets_a,
    b.support AS baskets_b,
    count(*) * a.all_baskets / (a.support * b.support) AS lift
FROM supported AS a JOIN supported AS b ON a.address = b.address AND a.call_day = b.call_day AND a.type < b.type
GROUP BY a.type, b.type, a.support, b.support, a.all_baskets
HAVING count(*) >= 2 AND count(*) * 10000 >= a.all_baskets
