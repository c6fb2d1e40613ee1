SELECT * RENAME (shipping_limit_date AS shipping_limit_at) FROM raw_order_items
