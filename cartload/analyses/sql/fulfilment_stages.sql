-- uses: customer_orders
WITH timed AS (
    SELECT month, is_late_delivery,
        epoch(order_approved_at - order_purchased_at) / 86400 AS approval,
        epoch(order_delivered_carrier_at - order_approved_at) / 86400 AS handling,
        epoch(order_delivered_customer_at - order_delivered_carrier_at) / 86400 AS transit
    FROM customer_orders WHERE order_status = 'delivered'
)
SELECT month, is_late_delivery, count(*) AS nb_orders, avg(approval) AS avg_approval_days,
    avg(handling) AS avg_handling_days, avg(transit) AS avg_transit_days
FROM timed WHERE approval >= 0 AND handling >= 0 AND transit >= 0
GROUP BY ALL
