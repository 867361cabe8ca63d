WITH by_type AS (
    SELECT
        state,
        city,
        address,
        original_crime_type_name AS main_type,
        count(original_crime_type_name) AS main_type_calls,
        count(*) AS n,
        count(*) FILTER (disposition = 'ARR') AS arrested
    FROM service_calls
    WHERE address <> ''
    GROUP BY state, city, address, main_type
), addresses AS (
    SELECT *, sum(n) OVER place::BIGINT AS calls, sum(arrested) OVER place::BIGINT AS arrests
    FROM by_type
    WINDOW place AS (PARTITION BY state, city, address)
    QUALIFY row_number() OVER (place ORDER BY main_type_calls DESC, main_type) = 1
)
SELECT
    state,
    city,
    row_number() OVER (PARTITION BY state, city ORDER BY calls DESC, address)::INTEGER AS city_rank,
    address,
    calls,
    arrests,
    main_type,
    main_type_calls
FROM addresses
QUALIFY city_rank <= 10
