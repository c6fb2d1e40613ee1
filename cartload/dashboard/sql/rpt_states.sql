-- uses: rpt_customers_by_state
SELECT customer_state FROM rpt_customers_by_state WHERE customer_state IS NOT NULL
