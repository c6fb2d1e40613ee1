-- uses: customer_orders, dim_customers
SELECT customer_type, count(DISTINCT customer_unique_id) AS nb_customers,
    sum(total_payment_value) AS revenue,
    round(round(100 * revenue / count(*), 7)) / 100 AS avg_basket
FROM customer_orders JOIN dim_customers USING (customer_unique_id)
GROUP BY customer_type
