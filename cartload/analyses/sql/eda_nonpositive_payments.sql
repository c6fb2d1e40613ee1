SELECT * FROM raw_payments WHERE payment_value <= 0
