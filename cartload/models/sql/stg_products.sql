SELECT product.*
    REPLACE (ifnull(
        (SELECT product_category_name_english FROM raw_translation
         WHERE product_category_name = product.product_category_name),
        product.product_category_name) AS product_category_name)
    RENAME (
        product_name_lenght AS product_name_length,
        product_description_lenght AS product_description_length)
FROM raw_products AS product
