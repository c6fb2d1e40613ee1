SELECT * FROM (VALUES
    ('orders', (SELECT count(*) FROM raw_orders)),
    ('customers', (SELECT count(*) FROM raw_customers)),
    ('order_items', (SELECT count(*) FROM raw_order_items)),
    ('payments', (SELECT count(*) FROM raw_payments)),
    ('reviews', (SELECT count(*) FROM raw_reviews)),
    ('products', (SELECT count(*) FROM raw_products)),
    ('sellers', (SELECT count(*) FROM raw_sellers)),
    ('geolocation', (SELECT count(*) FROM raw_geolocation))
) AS volumes(table_name, nb_rows)
