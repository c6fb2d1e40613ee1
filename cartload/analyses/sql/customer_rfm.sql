-- uses: customer_orders
WITH persons AS (
    SELECT customer_unique_id, max(order_purchased_at)::DATE AS last_day,
        count(*) AS nb_orders, sum(total_payment_value) AS revenue, count(*) OVER () AS everyone
    FROM customer_orders WHERE is_sale AND month IS NOT NULL AND customer_unique_id IS NOT NULL
    GROUP BY 1
)
SELECT customer_unique_id, (max(last_day) OVER () - last_day)::INT AS recency_days,
    nb_orders, revenue,
    (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // everyone)::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY nb_orders) - 1) // everyone)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY round(100 * revenue)) - 1) // everyone)::INT AS revenue_score
FROM persons
