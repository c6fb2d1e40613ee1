SELECT dense_rank() OVER (ORDER BY nb_payments DESC, order_id) AS rank, *
FROM (
    SELECT order_id, count(*) OVER own AS nb_payments, sum(payment_value) OVER own AS total_paid,
        * EXCLUDE (order_id)
    FROM raw_payments WINDOW own AS (PARTITION BY order_id)
)
QUALIFY rank <= 5
