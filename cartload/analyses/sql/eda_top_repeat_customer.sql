SELECT customer_unique_id, count(*) AS nb_orders
FROM raw_customers GROUP BY ALL
ORDER BY nb_orders DESC, customer_unique_id LIMIT 1
