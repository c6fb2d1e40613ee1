-- uses: stg_geolocation
WITH located AS (
    SELECT *, abs(latitude) > 90 OR abs(longitude) > 180 AS is_off,
        latitude = 0 AND longitude = 0 AS is_zero
    FROM stg_geolocation WHERE latitude + longitude IS NOT NULL
), homes AS (
    SELECT zip_code_prefix, median(latitude) AS zip_latitude, median(longitude) AS zip_longitude
    FROM located WHERE NOT (is_off OR is_zero) GROUP BY ALL
), points AS (
    SELECT *,
        [sin(radians(p[1])) * sin(radians(zip_latitude))
             + cos(radians(p[1])) * cos(radians(zip_latitude)) * cos(radians(p[2] - zip_longitude))
             >= cos(100 / 6371)
         FOR p IN [[latitude, longitude], [longitude, latitude], [-latitude, longitude],
                   [latitude, -longitude], [-latitude, -longitude]]] AS is_near
    FROM located LEFT JOIN homes USING (zip_code_prefix)
)
SELECT * EXCLUDE (is_off, is_zero, is_near), CASE
    WHEN is_off THEN 'out_of_range'
    WHEN is_zero THEN 'zero'
    WHEN is_near[2] THEN 'swapped'
    WHEN true IN is_near THEN 'wrong_sign'
    ELSE 'unexplained' END AS fault
FROM points WHERE is_off OR is_zero OR NOT is_near[1]
