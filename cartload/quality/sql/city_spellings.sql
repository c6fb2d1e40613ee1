WITH addresses(state, city) AS (
    SELECT geolocation_state, geolocation_city FROM raw_geolocation
    UNION ALL SELECT customer_state, customer_city FROM raw_customers
    UNION ALL SELECT seller_state, seller_city FROM raw_sellers
), spellings AS (
    SELECT state, city, count(*) AS nb_rows,
        trim(regexp_replace(strip_accents(lower(split_part(city, ',', 1))), '[ \t\r\n]+', ' ', 'g'),
             ' ') AS city_key
    FROM addresses WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY state, city
)
SELECT *, first(city) OVER (PARTITION BY state, city_key ORDER BY nb_rows DESC, city) AS standard_city
FROM spellings
