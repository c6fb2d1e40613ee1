SELECT count(*) AS nb_rows,
    count(DISTINCT customer_id) AS distinct_customer_ids,
    count(DISTINCT customer_unique_id) AS distinct_persons
FROM raw_customers
