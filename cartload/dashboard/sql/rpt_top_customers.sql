-- uses: period_orders, dim_customers
SELECT row_number() OVER (ORDER BY round(100 * revenue) DESC, customer_unique_id) AS rank,
    nb_orders, customer_state, revenue
FROM (
    SELECT customer_unique_id, sum(total_payment_value) AS revenue
    FROM period_orders WHERE in_focus GROUP BY ALL
) JOIN dim_customers USING (customer_unique_id)
QUALIFY rank <= 10
