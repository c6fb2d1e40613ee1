-- uses: dim_products, labelled_categories
SELECT product_id, left(product_id, 8) || '…' AS product_id_short, label,
    replace(format('{:,}', nb_times_sold), ',', ' ') AS units_text,
    if(round(total_revenue, 2) >= 1000000,
       replace(format('{:.1f} M R$', total_revenue / 1000000), '.', ','),
       replace(format('{:,} R$', trunc(round(total_revenue, 2))::BIGINT), ',', ' ')) AS revenue_text
FROM dim_products LEFT JOIN labelled_categories USING (product_category_name)
