SELECT updated_at::DATE AS day, order_status, count(DISTINCT update_id) AS nb_updates,
    count(DISTINCT update_id) FILTER (loaded_at > updated_at + INTERVAL 24 HOUR) AS nb_late_arrivals,
    max(epoch(loaded_at - updated_at)) / 3600 AS max_lag_hours
FROM order_updates GROUP BY ALL
