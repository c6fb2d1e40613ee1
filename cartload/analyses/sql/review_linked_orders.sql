WITH RECURSIVE reach(order_id, other_id) AS (
    SELECT DISTINCT order_id, order_id FROM raw_reviews
    UNION
    SELECT reach.order_id, next.order_id
    FROM reach JOIN raw_reviews AS here ON here.order_id = reach.other_id
    JOIN raw_reviews AS next USING (review_id)
), members AS (
    SELECT order_id, min(other_id) AS group_id FROM reach GROUP BY ALL
)
SELECT * FROM members JOIN (
    SELECT group_id, count(DISTINCT order_id) AS nb_orders, count(DISTINCT review_id) AS nb_reviews
    FROM members JOIN raw_reviews USING (order_id) GROUP BY ALL
) USING (group_id)
