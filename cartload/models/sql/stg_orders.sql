SELECT * RENAME (
        order_purchase_timestamp AS order_purchased_at,
        order_delivered_carrier_date AS order_delivered_carrier_at,
        order_delivered_customer_date AS order_delivered_customer_at,
        order_estimated_delivery_date AS order_estimated_delivery_at),
    (order_purchase_timestamp > least(order_approved_at, order_delivered_customer_date)
        OR order_approved_at > order_delivered_customer_date) IS TRUE AS has_date_anomaly,
    order_delivered_customer_date > ifnull(order_estimated_delivery_date, 'infinity')
        AS is_late_delivery
FROM raw_orders
