WITH charged(order_id, owed) AS (
    SELECT order_id, sum(round(ifnull(price, 0) * 100) + round(ifnull(freight_value, 0) * 100))
    FROM raw_order_items GROUP BY ALL
), received(order_id, got) AS (
    SELECT order_id, sum(round(ifnull(payment_value, 0) * 100)) FROM raw_payments GROUP BY ALL
)
SELECT order_id, order_status,
    ifnull(owed, 0) / 100 AS due, ifnull(got, 0) / 100 AS paid, paid - due AS difference,
    CASE WHEN customer_id IS NULL THEN 'unknown_order'
        WHEN owed IS NULL THEN 'no_items'
        WHEN got IS NULL THEN 'no_payment'
        WHEN got > owed + 1 THEN 'overpaid'
        WHEN got < owed - 1 THEN 'underpaid' END AS issue
FROM raw_orders FULL JOIN charged USING (order_id) FULL JOIN received USING (order_id)
WHERE issue IS NOT NULL
