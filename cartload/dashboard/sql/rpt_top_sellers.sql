-- uses: top_sellers
WITH leading_one AS (
    SELECT seller_state, count(seller_state) AS based FROM top_sellers
    GROUP BY ALL ORDER BY based DESC, seller_state LIMIT 1
)
SELECT rank, left(seller_id, 8) || '…' AS seller_id_short, * EXCLUDE (rank, seller_id),
    (SELECT seller_state FROM leading_one) AS leading_state,
    (SELECT based FROM leading_one) AS nb_in_leading_state
FROM top_sellers
