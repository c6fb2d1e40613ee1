-- uses: eda_row_counts, eda_customer_keys, eda_order_health, eda_nonpositive_payments
-- uses: eda_product_nulls, eda_translation_coverage, eda_geo_counts
WITH figures AS (
    SELECT COLUMNS(* EXCLUDE (nb_rows))::DOUBLE
    FROM eda_customer_keys, eda_order_health, eda_product_nulls, eda_translation_coverage,
        eda_geo_counts, (SELECT count(*) AS nonpositive_payments FROM eda_nonpositive_payments)
)
SELECT metric, value FROM figures UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'rows_' || table_name, nb_rows FROM eda_row_counts
