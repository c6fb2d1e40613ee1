-- uses: newest_updates
SELECT order_id, order_status, order_estimated_delivery_date,
    (clock::DATE - order_estimated_delivery_date::DATE)::INT AS days_overdue
FROM newest_updates, (SELECT max(updated_at) AS clock FROM order_updates)
WHERE order_delivered_customer_date IS NULL AND order_estimated_delivery_date < clock
    AND (order_status IN ('delivered', 'canceled', 'unavailable')) IS NOT TRUE
