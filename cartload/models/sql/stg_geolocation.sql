SELECT DISTINCT * FROM raw_geolocation AS point(zip_code_prefix, latitude, longitude, city, state)
