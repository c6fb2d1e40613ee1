-- Covers the tables that have rows.
-- uses: stg_orders, stg_order_items, stg_payments, stg_reviews, stg_products, stg_geolocation
WITH staged(model, record) AS (
    SELECT 'stg_orders', to_json(stg_orders) FROM stg_orders
    UNION ALL SELECT 'stg_customers', to_json(raw_customers) FROM raw_customers
    UNION ALL SELECT 'stg_order_items', to_json(stg_order_items) FROM stg_order_items
    UNION ALL SELECT 'stg_payments', to_json(stg_payments) FROM stg_payments
    UNION ALL SELECT 'stg_reviews', to_json(stg_reviews) FROM stg_reviews
    UNION ALL SELECT 'stg_products', to_json(stg_products) FROM stg_products
    UNION ALL SELECT 'stg_sellers', to_json(raw_sellers) FROM raw_sellers
    UNION ALL SELECT 'stg_geolocation', to_json(stg_geolocation) FROM stg_geolocation
), cells(model, column_name, cell) AS (
    SELECT model, unnest(map_entries(record::MAP(VARCHAR, VARCHAR)), recursive := true) FROM staged
)
SELECT model, column_name, count(*) AS nb_rows,
    count(*) - count(cell) AS nb_nulls, count(DISTINCT cell) AS nb_distinct
FROM cells GROUP BY ALL
