SELECT count(*) FILTER (product_id NOT IN (SELECT product_id FROM raw_order_items)) AS never_sold,
    round(10000 * never_sold / nullif(count(*), 0)) / 100 AS pct_catalogue
FROM raw_products
