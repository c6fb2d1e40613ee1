-- uses: stg_geolocation
SELECT zip_code_prefix, median(latitude) AS latitude, median(longitude) AS longitude
FROM stg_geolocation
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND zip_code_prefix IS NOT NULL
GROUP BY ALL
