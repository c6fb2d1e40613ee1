SELECT seller_id, seller_city, seller_state,
    count(order_id) AS nb_items_sold,
    count(DISTINCT order_id) AS nb_orders,
    ifnull(sum(price), 0) AS total_revenue,
    ifnull(sum(freight_value), 0) AS total_freight_collected
FROM raw_sellers LEFT JOIN raw_order_items USING (seller_id)
GROUP BY ALL
