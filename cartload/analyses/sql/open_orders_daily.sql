-- uses: customer_orders
WITH sales(bought, arrived, promised) AS (
    SELECT order_purchased_at::DATE, order_delivered_customer_at::DATE,
        order_estimated_delivery_at::DATE
    FROM customer_orders WHERE is_sale AND month IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS day FROM sales
)
SELECT day, count(*) FILTER (bought = day) AS nb_purchased,
    count(*) FILTER (arrived IS NULL OR arrived > day) AS nb_open,
    count(*) FILTER ((arrived IS NULL OR arrived > day) AND promised <= day) AS nb_overdue
FROM days JOIN sales ON bought <= day
GROUP BY day
