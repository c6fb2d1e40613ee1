SELECT order_status, count(DISTINCT order_id) AS nb_orders, ifnull(sum(payment_value), 0) AS revenue
FROM raw_orders LEFT JOIN raw_payments USING (order_id)
GROUP BY ALL
