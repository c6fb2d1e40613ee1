-- uses: dim_customers
SELECT customer_state, count(*) AS nb_customers FROM dim_customers GROUP BY ALL
