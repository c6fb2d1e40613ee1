-- uses: category_sales
SELECT (SELECT count(*) FROM raw_products) AS nb_products, sum(revenue) AS total_revenue
FROM category_sales
