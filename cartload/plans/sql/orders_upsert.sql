-- uses: newest_updates
WITH fed AS (SELECT * EXCLUDE (update_id, updated_at, loaded_at) FROM newest_updates)
SELECT fed.*, update_id AS last_update_id, CASE
    WHEN order_id NOT IN (SELECT order_id FROM raw_orders) THEN 'inserted'
    WHEN order_id IN (SELECT order_id FROM (FROM fed EXCEPT FROM raw_orders)) THEN 'updated'
    ELSE 'unchanged' END AS change
FROM fed JOIN newest_updates USING (order_id)
UNION ALL
SELECT *, NULL, 'unchanged' FROM raw_orders ANTI JOIN order_updates USING (order_id)
