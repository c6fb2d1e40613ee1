WITH states AS (
    SELECT seller_state, count(DISTINCT seller_id) AS nb_sellers, ifnull(sum(price), 0) AS revenue
    FROM raw_sellers LEFT JOIN raw_order_items USING (seller_id) GROUP BY ALL
)
SELECT seller_state, row_number() OVER (ORDER BY round(100 * revenue) DESC, seller_state) AS rank,
    nb_sellers, revenue, 100 * revenue / nullif(sum(revenue) OVER (), 0) AS pct_revenue
FROM states
