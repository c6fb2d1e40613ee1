-- uses: stg_geolocation, zip_locations
SELECT zip_code_prefix, nb_points, latitude, longitude,
    (SELECT city FROM stg_geolocation
     WHERE zip_code_prefix = prefix.zip_code_prefix AND city IS NOT NULL
     GROUP BY city ORDER BY count(*) DESC, city LIMIT 1) AS city,
    (SELECT state FROM stg_geolocation
     WHERE zip_code_prefix = prefix.zip_code_prefix AND state IS NOT NULL
     GROUP BY state ORDER BY count(*) DESC, state LIMIT 1) AS state,
    (SELECT count(DISTINCT customer_unique_id) FROM raw_customers
     WHERE customer_zip_code_prefix = prefix.zip_code_prefix) AS nb_customers,
    (SELECT count(*) FROM raw_sellers
     WHERE seller_zip_code_prefix = prefix.zip_code_prefix) AS nb_sellers
FROM (SELECT zip_code_prefix, count(*) AS nb_points FROM stg_geolocation GROUP BY ALL) AS prefix
LEFT JOIN zip_locations USING (zip_code_prefix)
WHERE zip_code_prefix IS NOT NULL
