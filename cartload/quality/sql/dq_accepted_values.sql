-- uses: dim_customers
SELECT 'stg_payments' AS model, 'payment_type' AS column_name,
    count(DISTINCT payment_type) AS failures, count(*) AS nb_bad_rows
FROM raw_payments
WHERE payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
UNION ALL
SELECT 'stg_reviews', 'review_score', count(DISTINCT review_score), count(*)
FROM raw_reviews WHERE review_score NOT BETWEEN 1 AND 5
UNION ALL
SELECT 'dim_customers', 'customer_type', count(DISTINCT customer_type), count(*)
FROM dim_customers WHERE customer_type NOT IN ('one_time', 'returning')
