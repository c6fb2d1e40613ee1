SELECT delivery.order_id, review_id, order_delivered_customer_date AS delivered_at, review_score,
    epoch(review_answer_timestamp - delivered_at) / 3600 AS hours_to_answer
FROM raw_orders AS delivery LEFT JOIN (SELECT DISTINCT * FROM raw_reviews) AS review
    ON review.order_id = delivery.order_id AND review_answer_timestamp
        BETWEEN order_delivered_customer_date AND order_delivered_customer_date + INTERVAL 14 DAY
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
