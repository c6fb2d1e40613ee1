-- uses: stg_geolocation
SELECT zip_code_prefix, count(*) AS nb_points, count(latitude + longitude) AS nb_located
FROM stg_geolocation GROUP BY ALL
