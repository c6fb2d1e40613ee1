-- uses: category_sales
SELECT row_number() OVER (ORDER BY round(100 * revenue) DESC, product_category_name) AS rank, *
FROM category_sales
QUALIFY rank <= 10
