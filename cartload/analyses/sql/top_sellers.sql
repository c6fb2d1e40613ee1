-- uses: stg_orders
WITH sellers AS (
    SELECT seller_id, seller_state,
        count(DISTINCT order_id) AS nb_orders, ifnull(sum(price), 0) AS total_revenue,
        count(*) FILTER (order_status = 'delivered') AS delivered,
        count(*) FILTER (order_status = 'delivered' AND is_late_delivery) AS late
    FROM raw_sellers JOIN raw_order_items USING (seller_id) LEFT JOIN stg_orders USING (order_id)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY round(100 * total_revenue) DESC, seller_id) AS rank,
    * EXCLUDE (delivered, late), round(10000 * late / delivered) / 100 AS pct_late
FROM sellers WHERE delivered > 0
QUALIFY rank <= 10
