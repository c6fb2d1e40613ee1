-- uses: stg_products, stg_geolocation, dim_customers, dim_products, dim_sellers
-- uses: fct_orders, fct_order_items
WITH filled AS (
    SELECT 'stg_customers' AS model, count(*) AS total,
        count(COLUMNS(['customer_id', 'customer_unique_id'])) FROM raw_customers
    UNION ALL BY NAME SELECT 'stg_order_items' AS model, count(*) AS total,
        count(COLUMNS(['order_id', 'order_item_id', 'product_id', 'seller_id', 'price']))
        FROM raw_order_items
    UNION ALL BY NAME SELECT 'stg_payments' AS model, count(*) AS total,
        count(COLUMNS(['order_id', 'payment_sequential', 'payment_value'])) FROM raw_payments
    UNION ALL BY NAME SELECT 'stg_reviews' AS model, count(*) AS total,
        count(COLUMNS(['review_id', 'order_id', 'review_score'])) FROM raw_reviews
    UNION ALL BY NAME SELECT 'stg_products' AS model, count(*) AS total,
        count(COLUMNS(['product_id', 'product_category_name', 'product_weight_g'])) FROM stg_products
    UNION ALL BY NAME SELECT 'stg_sellers' AS model, count(*) AS total,
        count(COLUMNS(['seller_id'])) FROM raw_sellers
    UNION ALL BY NAME SELECT 'stg_geolocation' AS model, count(*) AS total,
        count(COLUMNS(['zip_code_prefix'])) FROM stg_geolocation
    UNION ALL BY NAME SELECT 'dim_customers' AS model, count(*) AS total,
        count(COLUMNS(['customer_unique_id', 'nb_orders'])) FROM dim_customers
    UNION ALL BY NAME SELECT 'fct_orders' AS model, count(*) AS total,
        count(COLUMNS(['order_id', 'customer_id', 'total_payment_value'])) FROM fct_orders
    UNION ALL BY NAME SELECT 'dim_products' AS model, count(*) AS total,
        count(COLUMNS(['product_id', 'nb_times_sold'])) FROM dim_products
    UNION ALL BY NAME SELECT 'dim_sellers' AS model, count(*) AS total,
        count(COLUMNS(['seller_id', 'nb_items_sold'])) FROM dim_sellers
    UNION ALL BY NAME SELECT 'fct_order_items' AS model, count(*) AS total,
        count(COLUMNS(['order_id', 'product_id', 'seller_id'])) FROM fct_order_items
)
SELECT model, column_name,
    if(column_name IN ('product_category_name', 'product_weight_g'), 'warn', 'error') AS severity,
    total - present AS failures
FROM filled UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (model, total))))
