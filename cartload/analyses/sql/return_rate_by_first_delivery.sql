-- uses: customer_orders
WITH first_orders AS (
    SELECT *, CASE
        WHEN is_late_delivery IS NOT NULL THEN if(is_late_delivery, 'late', 'on_time')
        WHEN NOT is_sale OR order_estimated_delivery_at
            < (SELECT max(order_purchased_at) FROM customer_orders) THEN 'failed'
        ELSE 'in_transit' END AS first_delivery
    FROM customer_orders WHERE month IS NOT NULL AND customer_unique_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_unique_id ORDER BY order_purchased_at, order_id) = 1
), persons AS (
    SELECT month, first_delivery, first_delivery <> 'in_transit' AND EXISTS (
        FROM customer_orders AS later
        WHERE later.customer_unique_id = this.customer_unique_id
            AND later.order_purchased_at > this.order_purchased_at
            AND later.order_purchased_at > coalesce(this.order_delivered_customer_at,
                this.order_estimated_delivery_at, this.order_purchased_at)) AS returned
    FROM first_orders AS this
)
SELECT month AS cohort_month, first_delivery,
    count(*) AS nb_customers, count(*) FILTER (returned) AS nb_returned,
    if(first_delivery = 'in_transit', NULL, 100 * nb_returned / nb_customers) AS pct_returned
FROM persons GROUP BY 1, 2
