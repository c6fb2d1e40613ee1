WITH calendar AS (
    SELECT unnest(generate_series(min(order_purchase_timestamp)::DATE,
                                  max(order_purchase_timestamp)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM raw_orders
), volumes AS (
    SELECT day, count(order_id) AS nb_orders
    FROM calendar LEFT JOIN raw_orders ON order_purchase_timestamp::DATE = day GROUP BY day
)
SELECT day, nb_orders, usual_orders,
    (sqrt(nb_orders) - sqrt(usual_orders)) / greatest(width / 2.563, 0.5) AS deviations
FROM volumes AS today, LATERAL (
    SELECT count(*) AS history, median(nb_orders) AS usual_orders,
        sqrt(quantile_cont(nb_orders, 0.9)) - sqrt(quantile_cont(nb_orders, 0.1)) AS width
    FROM volumes WHERE today.day - day BETWEEN 1 AND 28
)
WHERE history >= 14 AND abs(deviations) > 4 AND abs(nb_orders - usual_orders) > usual_orders / 4
