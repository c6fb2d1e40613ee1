-- uses: warehouse_build, quality_suite
WITH results AS (
    SELECT quality_suite.model, status, ifnull(parent, quality_suite.model) AS other
    FROM quality_suite LEFT JOIN dq_relationships AS link
        ON kind = 'relationships' AND link.model = quality_suite.model
        AND link.column_name = quality_suite.column_name
), withheld AS (
    SELECT mart FROM results, (VALUES
        ('dim_customers', ['stg_customers', 'stg_orders']),
        ('dim_products', ['stg_products', 'stg_order_items']),
        ('dim_sellers', ['stg_sellers', 'stg_order_items']),
        ('fct_order_items', ['stg_order_items', 'stg_orders']),
        ('fct_orders', ['stg_orders', 'stg_order_items', 'stg_payments', 'stg_reviews'])
    ) AS marts(mart, inputs)
    WHERE status = 'fail' AND list_has_all(inputs, [model, other])
), findings AS (
    SELECT model, nb_rows, model IN (FROM withheld) AS is_withheld,
        count(*) FILTER (status = 'fail') AS nb_failed, count(*) FILTER (status = 'warn') AS nb_warned
    FROM warehouse_build LEFT JOIN (
        FROM results WHERE model NOT IN (FROM withheld) AND other NOT IN (FROM withheld)
    ) USING (model)
    GROUP BY model, nb_rows
)
SELECT model,
    if(is_withheld, 'skipped', if(nb_failed > 0, 'failed', if(nb_warned > 0, 'warned', 'passed')))
        AS status,
    if(is_withheld, NULL, nb_rows) AS nb_rows, nb_failed, nb_warned
FROM findings
