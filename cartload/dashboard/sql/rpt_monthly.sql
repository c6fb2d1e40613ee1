-- uses: period_orders
SELECT month, count(*) AS nb_orders, sum(total_payment_value) AS revenue
FROM period_orders WHERE is_sale AND in_focus GROUP BY ALL
