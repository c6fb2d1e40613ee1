WITH placed AS (
    SELECT *, row_number() OVER in_time AS place, count(*) OVER (PARTITION BY order_id) AS places
    FROM (SELECT DISTINCT * FROM order_updates)
    WINDOW in_time AS (PARTITION BY order_id ORDER BY updated_at, update_id)
    QUALIFY place = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER in_time
)
SELECT order_id, (row_number() OVER steps)::INT AS step, order_status, updated_at AS valid_from,
    lead(updated_at) OVER steps AS valid_to, epoch(valid_to - valid_from) / 3600 AS hours_in_status,
    ifnull(lead(place) OVER steps, places + 1) - place AS nb_updates
FROM placed WINDOW steps AS (PARTITION BY order_id ORDER BY place)
