-- uses: stg_orders
SELECT *, order_delivered_customer_at::DATE - order_purchased_at::DATE AS delivery_days
FROM stg_orders AS this,
    LATERAL (SELECT count(*), ifnull(sum(price), 0), ifnull(sum(freight_value), 0)
             FROM raw_order_items WHERE order_id = this.order_id)
        AS sold(nb_items, total_items_price, total_freight_value),
    LATERAL (SELECT count(*), ifnull(sum(payment_value), 0)
             FROM raw_payments WHERE order_id = this.order_id)
        AS paid(nb_payments, total_payment_value),
    LATERAL (SELECT avg(review_score), count(*) FROM raw_reviews WHERE order_id = this.order_id)
        AS rated(avg_review_score, nb_reviews)
