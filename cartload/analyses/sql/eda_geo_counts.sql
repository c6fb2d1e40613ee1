-- uses: stg_geolocation
SELECT (SELECT count(*) FROM raw_geolocation) AS nb_rows,
    count(DISTINCT zip_code_prefix) AS distinct_zips, count(*) AS distinct_points
FROM stg_geolocation
