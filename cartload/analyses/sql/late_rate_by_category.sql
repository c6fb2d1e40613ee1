-- uses: category_lateness
SELECT row_number() OVER (ORDER BY pct_late DESC, product_category_name) AS rank, *
FROM category_lateness
QUALIFY rank <= 15
