WITH keyed(measure, key) AS (
    SELECT 'items_per_order', order_id FROM raw_order_items
    UNION ALL SELECT 'payments_per_order', order_id FROM raw_payments
    UNION ALL SELECT 'orders_per_person', customer_unique_id FROM raw_customers
)
SELECT measure, nb_rows, count(*) AS nb_keys
FROM (SELECT measure, key, count(*) AS nb_rows FROM keyed GROUP BY ALL)
GROUP BY ALL
