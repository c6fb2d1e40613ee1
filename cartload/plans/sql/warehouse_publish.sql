-- uses: fct_orders, stg_products
SELECT product_category_name, seller_state, customer_state,
    count(*) AS nb_items,
    count(DISTINCT order_id) AS nb_orders,
    count(*) FILTER (is_late_delivery) AS nb_late_items,
    ifnull(sum(price), 0) AS revenue,
    avg(delivery_days) AS avg_delivery_days
FROM raw_order_items
JOIN fct_orders USING (order_id)
LEFT JOIN stg_products USING (product_id)
LEFT JOIN raw_sellers USING (seller_id)
LEFT JOIN raw_customers USING (customer_id)
WHERE order_status = 'delivered'
GROUP BY ALL
