-- uses: fct_orders
SELECT if(abs(delay) > 15, 15 * sign(delay), delay)::INT AS delay_days,
    count(*) AS nb_orders, count(score) AS nb_scored, avg(score) AS avg_score,
    100 * avg((score <= 2)::INT) AS pct_negative
FROM (
    SELECT order_delivered_customer_at::DATE - order_estimated_delivery_at::DATE, avg_review_score
    FROM fct_orders WHERE order_status = 'delivered'
) AS deliveries(delay, score)
WHERE delay IS NOT NULL GROUP BY 1
