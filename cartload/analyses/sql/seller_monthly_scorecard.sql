-- uses: customer_orders
WITH shipped AS (
    SELECT *, row_number() OVER (PARTITION BY seller_id, order_id) = 1 AS is_first
    FROM raw_order_items JOIN customer_orders USING (order_id)
    WHERE order_status = 'delivered' AND month IS NOT NULL
)
SELECT seller_id, month, count(DISTINCT order_id) AS nb_orders, ifnull(sum(price), 0) AS revenue,
    sum(revenue) OVER (PARTITION BY seller_id ORDER BY month) AS revenue_to_date,
    rank() OVER (PARTITION BY month ORDER BY round(100 * revenue) DESC) AS rank_in_month,
    count(*) FILTER (order_delivered_carrier_at > shipping_limit_date) AS nb_missed_deadlines,
    count(DISTINCT order_id) FILTER (is_late_delivery) AS nb_late_orders,
    avg(avg_review_score) FILTER (is_first) AS avg_score
FROM shipped GROUP BY seller_id, month
