WITH arrivals(source_name, arrived_at) AS (
    SELECT source_name, landed_at FROM source_files WHERE source_name <> 'order_updates'
    UNION ALL SELECT 'order_updates', loaded_at FROM order_updates
)
SELECT source_name,
    max(arrived_at) FILTER (arrived_at <= TIMESTAMP '2019-01-01') AS last_arrival_at,
    epoch(TIMESTAMP '2019-01-01' - last_arrival_at) / 3600 AS age_hours,
    if(age_hours <= 24, 'pass', if(age_hours <= 168, 'warn', 'fail')) AS status
FROM unnest(['orders', 'customers', 'order_items', 'payments', 'reviews', 'products', 'sellers',
             'geolocation', 'translation', 'order_updates']) AS expected(source_name)
LEFT JOIN arrivals USING (source_name)
GROUP BY source_name
