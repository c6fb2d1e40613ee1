-- Within a run, a row's position and its position among rows of the same address differ alike.
-- uses: stg_orders
WITH islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchased_at, order_id)
        - row_number() OVER (
            PARTITION BY customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
            ORDER BY order_purchased_at, order_id) AS island
    FROM stg_orders JOIN raw_customers USING (customer_id) WHERE order_purchased_at IS NOT NULL
), runs AS (
    SELECT customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, island,
        min(order_purchased_at) AS valid_from, count(*) AS nb_orders,
        first(order_id ORDER BY order_purchased_at, order_id) AS first_order
    FROM islands GROUP BY ALL
)
SELECT customer_unique_id, (row_number() OVER moves)::INT AS version,
    customer_zip_code_prefix, customer_city, customer_state,
    valid_from, lead(valid_from) OVER moves AS valid_to, nb_orders
FROM runs WINDOW moves AS (PARTITION BY customer_unique_id ORDER BY valid_from, first_order)
