-- Every order fact with its customer, if known, and its purchase month.
-- uses: fct_orders
SELECT *,
    date_trunc('month', order_purchased_at)::TIMESTAMP AS month,
    order_status <> 'canceled' AND order_status <> 'unavailable' AS is_sale
FROM fct_orders LEFT JOIN raw_customers USING (customer_id)
