-- uses: eda_row_counts, stg_geolocation
SELECT 'stg_' || table_name AS model,
    if(table_name = 'geolocation', (SELECT count(*) FROM stg_geolocation), nb_rows) AS nb_rows,
    NULL::DOUBLE AS control_total
FROM eda_row_counts
UNION ALL
SELECT 'dim_customers', count(DISTINCT customer_unique_id), count(*)
FROM raw_orders JOIN raw_customers USING (customer_id)
UNION ALL
SELECT 'dim_products', count(DISTINCT product_id), ifnull(sum(price), 0)
FROM raw_products LEFT JOIN raw_order_items USING (product_id)
UNION ALL
SELECT 'dim_sellers', count(DISTINCT seller_id), ifnull(sum(price), 0)
FROM raw_sellers LEFT JOIN raw_order_items USING (seller_id)
UNION ALL
SELECT 'fct_orders', count(DISTINCT order_id), ifnull(sum(payment_value), 0)
FROM raw_orders LEFT JOIN raw_payments USING (order_id)
UNION ALL
SELECT 'fct_order_items', count(*), ifnull(sum(price), 0)
FROM raw_order_items SEMI JOIN raw_orders USING (order_id)
