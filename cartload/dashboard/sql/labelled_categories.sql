-- uses: stg_products
SELECT DISTINCT product_category_name,
    ifnull(label, replace(upper(product_category_name[1]) || lower(product_category_name[2:]),
                          '_', ' ')) AS label
FROM stg_products LEFT JOIN category_labels ON category_name = product_category_name
