-- uses: stg_orders
SELECT count(*) FILTER (order_id NOT IN (SELECT order_id FROM raw_reviews)) AS orders_without_review,
    count(*) FILTER (has_date_anomaly) AS date_anomalies,
    count(*) FILTER (order_status = 'delivered') AS delivered_orders,
    count(*) FILTER (order_status = 'delivered' AND is_late_delivery) AS late_orders,
    round(10000 * late_orders / nullif(delivered_orders, 0)) / 100 AS pct_late
FROM stg_orders
