-- uses: period_orders, dim_customers
SELECT customer_type, if(customer_type = 'one_time', 'Achat unique', 'Client fidèle') AS label,
    count(DISTINCT customer_unique_id) AS nb_customers, sum(total_payment_value) AS revenue,
    100 * nb_customers / sum(nb_customers) OVER () AS pct_customers,
    100 * revenue / nullif(sum(revenue) OVER (), 0) AS pct_revenue
FROM period_orders JOIN dim_customers USING (customer_unique_id)
GROUP BY customer_type
