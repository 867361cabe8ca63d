SELECT
    (3 - grouping(state) - grouping(city) - grouping(address_type))::INTEGER AS depth,
    state,
    city,
    address_type,
    count(*) AS calls,
    count(DISTINCT address) AS addresses,
    avg(if(disposition = 'ARR', 1, 0)) AS arrest_share
FROM service_calls
GROUP BY ROLLUP (state, city, address_type)
