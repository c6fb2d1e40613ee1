-- uses: category_sales, labelled_categories, rpt_catalogue
WITH named AS (
    SELECT row_number() OVER (ORDER BY round(100 * revenue) DESC, product_category_name) AS rank,
        product_category_name, label, revenue
    FROM category_sales JOIN labelled_categories USING (product_category_name)
)
SELECT *, (SELECT nb_products FROM rpt_catalogue) AS catalogue_size,
    100 * (SELECT sum(revenue) FROM named WHERE rank <= 3)
        / (SELECT nullif(total_revenue, 0) FROM rpt_catalogue) AS pct_top3
FROM named WHERE rank <= 15
