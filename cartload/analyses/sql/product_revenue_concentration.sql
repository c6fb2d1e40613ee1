-- uses: dim_products
WITH placed AS (
    SELECT product_id, round(100 * total_revenue)::BIGINT AS cents,
        row_number() OVER best_first AS rank,
        sum(greatest(cents, 0)) OVER best_first AS so_far, sum(greatest(cents, 0)) OVER () AS total
    FROM dim_products WINDOW best_first AS (ORDER BY round(100 * total_revenue) DESC, product_id)
)
SELECT product_id, cents / 100 AS total_revenue, rank,
    100 * so_far / nullif(total, 0) AS cumulative_pct,
    CASE WHEN cents <= 0 OR 100 * (so_far - cents) >= 95 * total THEN 'C'
        WHEN 100 * (so_far - cents) >= 80 * total THEN 'B' ELSE 'A' END AS abc_class
FROM placed
