-- uses: stg_products
SELECT product_id, product_category_name, COLUMNS('product_.*_(g|cm)$'), product_photos_qty,
    count(order_id) AS nb_times_sold,
    ifnull(sum(price), 0) AS total_revenue,
    avg(price) AS avg_selling_price
FROM stg_products LEFT JOIN raw_order_items USING (product_id)
GROUP BY ALL
