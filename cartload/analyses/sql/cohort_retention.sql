-- uses: customer_orders
WITH dated AS (
    SELECT *, min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM customer_orders WHERE month IS NOT NULL AND customer_unique_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
    count(DISTINCT customer_unique_id) AS nb_customers,
    100 * nb_customers / cohort_size AS pct_retained, sum(total_payment_value) AS revenue
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
