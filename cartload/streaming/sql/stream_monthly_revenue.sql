-- uses: newest_updates
SELECT date_trunc('month', order_purchase_timestamp)::TIMESTAMP AS month,
    count(DISTINCT order_id) AS nb_orders, ifnull(sum(payment_value), 0) AS revenue
FROM newest_updates LEFT JOIN raw_payments USING (order_id)
WHERE order_status <> 'canceled' AND order_status <> 'unavailable'
GROUP BY ALL
