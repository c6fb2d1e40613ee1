SELECT count(DISTINCT name) AS categories,
    count(DISTINCT name) FILTER (name IN (SELECT product_category_name FROM raw_translation))
        AS translated_categories,
    count(*) - count(english) AS untranslated_products
FROM (SELECT product_category_name AS name FROM raw_products)
LEFT JOIN raw_translation AS listed(name, english) USING (name)
