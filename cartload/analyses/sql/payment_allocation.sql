WITH totals AS (
    SELECT order_id, ifnull(sum(round(payment_value * 100)::HUGEINT), 0) AS total
    FROM raw_orders LEFT JOIN raw_payments USING (order_id) GROUP BY order_id
), valued AS (
    SELECT *, greatest(round(ifnull(price, 0) * 100) + round(ifnull(freight_value, 0) * 100), 0)
        ::HUGEINT AS amount
    FROM totals LEFT JOIN raw_order_items USING (order_id)
), weighted AS (
    SELECT *, if(sum(amount) OVER (PARTITION BY order_id) = 0, 1, amount) AS weight FROM valued
), shares AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id) AS whole,
        abs(total) * weight // whole AS share, abs(total) * weight % whole AS remainder
    FROM weighted
)
SELECT order_id, order_item_id, product_id, seller_id,
    (sign(total) * (share + (
        row_number() OVER (PARTITION BY order_id ORDER BY remainder DESC, order_item_id)
            <= abs(total) - sum(share) OVER (PARTITION BY order_id))::INT
    ))::BIGINT AS allocated_cents
FROM shares
