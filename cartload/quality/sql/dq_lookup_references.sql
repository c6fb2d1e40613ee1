-- uses: stg_geolocation, stg_products
WITH declared (model, column_name, parent, parent_column) AS (VALUES
    ('stg_customers', 'customer_zip_code_prefix', 'stg_geolocation', 'zip_code_prefix'),
    ('stg_sellers', 'seller_zip_code_prefix', 'stg_geolocation', 'zip_code_prefix'),
    ('stg_products', 'product_category_name', 'category_labels', 'category_name'),
    ('category_labels', 'category_name', 'raw_translation', 'product_category_name_english')
), cells (model, value) AS (
    SELECT 'stg_customers', customer_zip_code_prefix FROM raw_customers
    UNION ALL SELECT 'stg_sellers', seller_zip_code_prefix FROM raw_sellers
    UNION ALL SELECT 'stg_products', product_category_name FROM stg_products
    UNION ALL SELECT 'category_labels', category_name FROM category_labels
    UNION ALL SELECT 'stg_geolocation', zip_code_prefix FROM stg_geolocation
    UNION ALL SELECT 'raw_translation', product_category_name_english FROM raw_translation
), known (parent, value, is_known) AS (SELECT DISTINCT model, value, true FROM cells)
SELECT model, column_name, parent, parent_column, count(value) AS nb_checked,
    count(value) FILTER (is_known IS NULL) AS failures,
    count(DISTINCT value) FILTER (is_known IS NULL) AS nb_missing_keys
FROM declared LEFT JOIN cells USING (model) LEFT JOIN known USING (parent, value)
GROUP BY ALL
