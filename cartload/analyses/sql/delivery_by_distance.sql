-- uses: customer_orders, zip_locations
WITH shipments AS (
    SELECT delivery_days, is_late_delivery, freight_value,
        sin(radians(origin.latitude)) * sin(radians(goal.latitude))
        + cos(radians(origin.latitude)) * cos(radians(goal.latitude))
            * cos(radians(goal.longitude - origin.longitude)) AS cosine,
        if(cosine >= 1, 0, 6371 * acos(if(cosine < -1, -1, cosine))) AS km
    FROM raw_order_items JOIN customer_orders USING (order_id)
    LEFT JOIN raw_sellers USING (seller_id)
    LEFT JOIN zip_locations AS origin ON origin.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN zip_locations AS goal ON goal.zip_code_prefix = customer_zip_code_prefix
    WHERE order_status = 'delivered' AND delivery_days IS NOT NULL
)
SELECT list_max([band FOR band IN [0, 50, 200, 500, 1000, 2000] IF band <= km]) AS band_km,
    count(*) AS nb_items, avg(delivery_days) AS avg_delivery_days,
    100 * avg(is_late_delivery::INT) AS pct_late, avg(freight_value) AS avg_freight
FROM shipments GROUP BY 1
