SELECT product_category_name, count(*) AS nb_products
FROM raw_products ANTI JOIN raw_translation USING (product_category_name)
WHERE product_category_name IS NOT NULL
GROUP BY ALL
