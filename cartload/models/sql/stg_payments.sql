SELECT *, (payment_type = 'voucher' AND payment_value = 0) IS TRUE AS is_zero_value_voucher
FROM raw_payments
