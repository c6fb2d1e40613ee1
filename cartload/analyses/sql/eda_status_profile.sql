-- uses: stg_orders
SELECT order_status, count(*) AS nb_orders,
    round(10000 * nb_orders / (SELECT count(*) FROM raw_orders)) / 100 AS pct_orders,
    count(*) FILTER (order_id NOT IN (SELECT order_id FROM raw_reviews)) AS nb_without_review,
    count(*) FILTER (has_date_anomaly) AS nb_date_anomalies
FROM stg_orders
GROUP BY order_status
