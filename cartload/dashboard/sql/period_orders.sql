-- The orders of the default period.
-- uses: customer_orders
SELECT *, customer_state IN ('LU', 'KE') AS in_focus
FROM customer_orders
WHERE order_purchased_at::DATE BETWEEN DATE '2017-01-01' AND DATE '2018-08-31'
