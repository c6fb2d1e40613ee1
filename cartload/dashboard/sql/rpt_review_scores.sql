SELECT review_score, review_score || ' ★' AS label, count(*) AS nb_reviews
FROM raw_reviews GROUP BY ALL
