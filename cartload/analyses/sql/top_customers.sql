-- uses: customer_orders, dim_customers
SELECT row_number() OVER (ORDER BY round(100 * revenue) DESC, customer_unique_id) AS rank,
    customer_unique_id, nb_orders, customer_state, revenue
FROM (SELECT customer_unique_id, sum(total_payment_value) AS revenue FROM customer_orders GROUP BY 1)
JOIN dim_customers USING (customer_unique_id)
QUALIFY rank <= 10
