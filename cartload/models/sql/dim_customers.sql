-- uses: stg_orders
SELECT customer_unique_id,
    count(*) AS nb_orders,
    min(order_purchased_at) AS first_order_at,
    max(order_purchased_at) AS last_order_at,
    any_value(COLUMNS('customer_(city|state)') ORDER BY order_purchased_at DESC, order_id DESC)
        FILTER (order_purchased_at IS NOT NULL),
    if(count(*) > 1, 'returning', 'one_time') AS customer_type
FROM stg_orders JOIN raw_customers USING (customer_id)
GROUP BY customer_unique_id
