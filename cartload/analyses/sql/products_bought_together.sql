WITH baskets AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS popularity
    FROM raw_order_items GROUP BY order_id, product_id
)
SELECT one.product_id, other.product_id AS other_product_id, count(*) AS nb_orders,
    nb_orders / any_value(one.popularity) AS confidence,
    confidence / any_value(other.popularity) * (SELECT count(DISTINCT order_id) FROM baskets) AS lift
FROM baskets AS one JOIN baskets AS other USING (order_id)
WHERE one.product_id <> other.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
