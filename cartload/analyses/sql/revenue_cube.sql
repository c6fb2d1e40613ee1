-- uses: customer_orders
SELECT grouping(month, customer_state, order_status)::INT AS level,
    month, customer_state, order_status,
    count(*) AS nb_orders, count(DISTINCT customer_unique_id) AS nb_customers,
    count(*) FILTER (is_late_delivery) AS nb_late, sum(total_payment_value) AS revenue
FROM customer_orders
GROUP BY CUBE (month, customer_state, order_status) HAVING count(*) > 0
