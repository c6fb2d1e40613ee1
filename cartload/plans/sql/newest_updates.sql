SELECT unnest(arg_max(order_updates, (updated_at, update_id))) FROM order_updates GROUP BY order_id
