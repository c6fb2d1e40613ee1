SELECT row_number() OVER (ORDER BY nb_points DESC, zip_code_prefix) AS rank, *
FROM (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix,
        count(*) AS nb_points, count(DISTINCT point) AS nb_distinct_points
    FROM raw_geolocation AS point GROUP BY 1
)
QUALIFY rank <= 10
