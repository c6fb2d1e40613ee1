-- uses: dim_products, labelled_categories
SELECT row_number() OVER (ORDER BY round(100 * total_revenue) DESC, product_id) AS rank,
    left(product_id, 8) || '…' AS product_id_short, label, nb_times_sold, total_revenue
FROM dim_products LEFT JOIN labelled_categories USING (product_category_name)
QUALIFY rank <= 10
