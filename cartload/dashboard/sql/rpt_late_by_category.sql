-- uses: category_lateness, labelled_categories
SELECT product_category_name, label,
    row_number() OVER (ORDER BY pct_late DESC, product_category_name) AS rank,
    nb_orders, pct_late, avg_score
FROM category_lateness JOIN labelled_categories USING (product_category_name)
