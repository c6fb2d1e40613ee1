-- uses: monthly_revenue, revenue_by_status, revenue_by_customer_type, top_customers
-- uses: top_categories, dormant_products, late_rate_by_category, top_sellers
SELECT analysis, nb_rows, ifnull(total, 0) AS control_total FROM (
    SELECT 'monthly_revenue', count(*), sum(revenue) FROM monthly_revenue
    UNION ALL SELECT 'revenue_by_status', count(*), sum(revenue) FROM revenue_by_status
    UNION ALL SELECT 'revenue_by_customer_type', count(*), sum(revenue) FROM revenue_by_customer_type
    UNION ALL SELECT 'top_customers', count(*), sum(revenue) FROM top_customers
    UNION ALL SELECT 'top_categories', count(*), sum(revenue) FROM top_categories
    UNION ALL SELECT 'dormant_products', count(*), sum(never_sold) FROM dormant_products
    UNION ALL SELECT 'late_rate_by_category', count(*), sum(nb_orders) FROM late_rate_by_category
    UNION ALL SELECT 'top_sellers', count(*), sum(total_revenue) FROM top_sellers
) AS written(analysis, nb_rows, total)
