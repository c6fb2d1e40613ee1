-- uses: stg_products, dim_customers, dim_products, dim_sellers, fct_orders, fct_order_items
WITH declared(model, column_name, copies) AS (
    SELECT 'stg_customers', 'customer_id',
        ARRAY(SELECT count(customer_id) FROM raw_customers GROUP BY customer_id)
    UNION ALL SELECT 'stg_products', 'product_id',
        ARRAY(SELECT count(product_id) FROM stg_products GROUP BY product_id)
    UNION ALL SELECT 'dim_products', 'product_id',
        ARRAY(SELECT count(product_id) FROM dim_products GROUP BY product_id)
    UNION ALL SELECT 'stg_sellers', 'seller_id',
        ARRAY(SELECT count(seller_id) FROM raw_sellers GROUP BY seller_id)
    UNION ALL SELECT 'dim_sellers', 'seller_id',
        ARRAY(SELECT count(seller_id) FROM dim_sellers GROUP BY seller_id)
    UNION ALL SELECT 'dim_customers', 'customer_unique_id',
        ARRAY(SELECT count(customer_unique_id) FROM dim_customers GROUP BY customer_unique_id)
    UNION ALL SELECT 'fct_orders', 'order_id',
        ARRAY(SELECT count(order_id) FROM fct_orders GROUP BY order_id)
    UNION ALL SELECT 'stg_order_items', 'order_id,order_item_id',
        ARRAY(SELECT count(*) FROM raw_order_items GROUP BY order_id, order_item_id)
    UNION ALL SELECT 'fct_order_items', 'order_id,order_item_id',
        ARRAY(SELECT count(*) FROM fct_order_items GROUP BY order_id, order_item_id)
    UNION ALL SELECT 'stg_payments', 'order_id,payment_sequential',
        ARRAY(SELECT count(*) FROM raw_payments GROUP BY order_id, payment_sequential)
    UNION ALL SELECT 'stg_reviews', 'review_id,order_id',
        ARRAY(SELECT count(*) FROM raw_reviews GROUP BY review_id, order_id)
)
SELECT model, column_name,
    len([n FOR n IN copies IF n > 1]) AS failures,
    ifnull(list_sum([n - 1 FOR n IN copies IF n > 1]), 0)::BIGINT AS nb_extra_rows
FROM declared
