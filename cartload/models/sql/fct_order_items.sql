-- uses: stg_orders
SELECT item.* EXCLUDE (shipping_limit_date), shipping_limit_date AS shipping_limit_at,
    customer_id, order_status, order_purchased_at, has_date_anomaly, is_late_delivery
FROM raw_order_items AS item JOIN stg_orders USING (order_id)
