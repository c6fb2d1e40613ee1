-- uses: orders_upsert
SELECT order_id, order_status,
    order_delivered_customer_date > ifnull(order_estimated_delivery_date, 'infinity')
        AS is_late_delivery,
    order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS delivery_days,
    (SELECT count(*) FROM raw_order_items WHERE order_id = merged.order_id) AS nb_items,
    (SELECT ifnull(sum(payment_value), 0) FROM raw_payments WHERE order_id = merged.order_id)
        AS total_payment_value,
    (SELECT avg(review_score) FROM raw_reviews WHERE order_id = merged.order_id) AS avg_review_score
FROM orders_upsert AS merged
