-- uses: rpt_kpis, rpt_segments, rpt_top_categories, rpt_late_score_correlation
-- uses: rpt_sellers_by_state
WITH figures AS (
    SELECT nb_orders::DOUBLE AS nb_orders, revenue, avg_basket, pct_late,
        (SELECT max(if(customer_type = 'one_time', pct_customers, 0)) FROM rpt_segments)
            AS pct_customers,
        (SELECT catalogue_size::DOUBLE FROM rpt_top_categories WHERE rank = 1) AS catalogue_size,
        (SELECT pct_top3 FROM rpt_top_categories WHERE rank = 1) AS pct_top3,
        (SELECT correlation FROM rpt_late_score_correlation) AS correlation,
        (SELECT pct_revenue FROM rpt_sellers_by_state WHERE rank = 1) AS pct_revenue
    FROM rpt_kpis WHERE selection = 'all'
), tiles AS (
    SELECT tile, value, replace(format('{:,}', trunc(round(value, 2))::BIGINT), ',', ' ') AS grouped
    FROM figures UNPIVOT INCLUDE NULLS (value FOR tile IN (COLUMNS(*)))
)
SELECT tile, value, CASE
    WHEN value IS NULL THEN 'n.d.'
    WHEN tile IN ('nb_orders', 'catalogue_size') THEN grouped
    WHEN tile = 'revenue' AND value < 1000000 THEN grouped || ' R$'
    WHEN tile = 'revenue' THEN replace(printf('%.1f M R$', value / 1000000), '.', ',')
    WHEN tile = 'avg_basket' THEN printf('%.0f R$', value)
    WHEN tile = 'pct_late' THEN replace(printf('%.1f %%', value), '.', ',')
    WHEN tile = 'correlation' THEN printf('%.2f', value)
    ELSE printf('%.0f %%', value) END AS display
FROM tiles
