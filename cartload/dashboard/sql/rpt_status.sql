-- uses: period_orders
SELECT order_status, ifnull(french, order_status) AS label,
    count(*) AS nb_orders, sum(total_payment_value) AS revenue
FROM period_orders LEFT JOIN (VALUES
    ('delivered', 'Livrée'), ('shipped', 'Expédiée'), ('canceled', 'Annulée'),
    ('unavailable', 'Indisponible'), ('invoiced', 'Facturée'), ('processing', 'En préparation'),
    ('created', 'Créée'), ('approved', 'Approuvée')
) AS display_names(order_status, french) USING (order_status)
WHERE in_focus GROUP BY ALL
