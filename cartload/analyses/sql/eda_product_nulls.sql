SELECT count(*) AS nb_rows,
    count(*) FILTER (category) AS nulls_category,
    count(*) FILTER (weight) AS nulls_weight,
    count(*) FILTER (length) AS nulls_length,
    count(*) FILTER (description) AS nulls_description,
    count(*) FILTER (category AND description AND weight) AS empty_products
FROM (
    SELECT product_category_name IS NULL, product_weight_g IS NULL,
        product_length_cm IS NULL, product_description_lenght IS NULL
    FROM raw_products
) AS lacks(category, weight, length, description)
