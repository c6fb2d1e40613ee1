SELECT 'negative_price' AS rule, order_id, order_item_id AS line_number, price AS amount
FROM raw_order_items WHERE price < 0
UNION ALL
SELECT 'negative_freight', order_id, order_item_id, freight_value
FROM raw_order_items WHERE freight_value < 0
UNION ALL
SELECT 'negative_payment', order_id, payment_sequential, payment_value
FROM raw_payments WHERE payment_value < 0
UNION ALL
SELECT 'delivered_before_purchase', order_id, NULL, NULL
FROM raw_orders WHERE order_purchase_timestamp > order_delivered_customer_date
