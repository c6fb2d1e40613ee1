-- uses: stg_products, fct_orders
SELECT product_category_name, count(DISTINCT order_id) AS nb_orders,
    round(10000 * count(*) FILTER (is_late_delivery) / nb_orders) / 100 AS pct_late,
    round(round(100 * avg(avg_review_score), 7)) / 100 AS avg_score
FROM raw_order_items JOIN stg_products USING (product_id) JOIN fct_orders USING (order_id)
WHERE order_status = 'delivered'
GROUP BY 1 HAVING nb_orders > 100
