-- uses: period_orders
WITH chosen AS (
    SELECT unnest(['all', if(in_focus, 'states', NULL), if(customer_state = 'ZZ', 'nowhere', NULL)])
        AS selection, *
    FROM period_orders WHERE is_sale
)
SELECT selection, count(order_id) AS nb_orders, sum(total_payment_value) AS revenue,
    round(round(100 * revenue / nb_orders, 7)) / 100 AS avg_basket,
    round(10000 * count(*) FILTER (is_late_delivery)
          / nullif(count(*) FILTER (order_status = 'delivered'), 0)) / 100 AS pct_late
FROM unnest(['all', 'states', 'nowhere']) AS saved(selection) LEFT JOIN chosen USING (selection)
GROUP BY selection
