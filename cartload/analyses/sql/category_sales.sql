-- uses: stg_products
SELECT product_category_name, count(DISTINCT product_id) AS nb_products,
    count(order_id) AS units_sold, ifnull(sum(price), 0) AS revenue
FROM stg_products LEFT JOIN raw_order_items USING (product_id)
GROUP BY ALL
