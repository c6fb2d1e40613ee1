WITH payments AS (
    SELECT * REPLACE (ifnull(payment_type, 'not_defined') AS payment_type) FROM raw_payments
), mixes AS (
    SELECT order_id, string_agg(DISTINCT payment_type, '+' ORDER BY payment_type) AS payment_types,
        max(payment_installments) AS installments
    FROM payments GROUP BY ALL
)
SELECT payment_types, installments, count(DISTINCT order_id) AS nb_orders, count(*) AS nb_payments,
    ifnull(sum(payment_value), 0) AS total_paid,
    ifnull(sum(payment_value) FILTER (payment_type = 'voucher'), 0) AS voucher_paid
FROM payments JOIN mixes USING (order_id)
GROUP BY ALL
