-- uses: customer_orders
SELECT month, count(*) AS nb_orders, sum(total_payment_value) AS revenue,
    round(round(100 * revenue / nb_orders, 7)) / 100 AS avg_basket
FROM customer_orders WHERE is_sale GROUP BY month
