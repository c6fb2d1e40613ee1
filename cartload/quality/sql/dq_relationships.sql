-- uses: fct_order_items
SELECT 'stg_order_items' AS model, 'order_id' AS column_name, 'stg_orders' AS parent,
    count(order_id) AS failures, count(DISTINCT order_id) AS nb_missing_keys
FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
UNION ALL
SELECT 'stg_payments', 'order_id', 'stg_orders', count(order_id), count(DISTINCT order_id)
FROM raw_payments ANTI JOIN raw_orders USING (order_id)
UNION ALL
SELECT 'stg_reviews', 'order_id', 'stg_orders', count(order_id), count(DISTINCT order_id)
FROM raw_reviews ANTI JOIN raw_orders USING (order_id)
UNION ALL
SELECT 'fct_orders', 'customer_id', 'stg_customers', count(customer_id), count(DISTINCT customer_id)
FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
UNION ALL
SELECT 'fct_order_items', 'product_id', 'dim_products', count(product_id), count(DISTINCT product_id)
FROM fct_order_items ANTI JOIN raw_products USING (product_id)
UNION ALL
SELECT 'fct_order_items', 'seller_id', 'dim_sellers', count(seller_id), count(DISTINCT seller_id)
FROM fct_order_items ANTI JOIN raw_sellers USING (seller_id)
