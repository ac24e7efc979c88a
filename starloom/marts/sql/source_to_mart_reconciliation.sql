SELECT year(h.order_date)::INT AS year,
       CASE WHEN h.order_id IS NULL THEN 'no_header'
            WHEN h.order_date IS NULL THEN 'no_date'
            WHEN p.id IS NULL THEN 'unknown_product'
            WHEN d.unit_price IS NULL OR d.quantity IS NULL OR d.discount IS NULL THEN 'null_measure'
            ELSE 'complete' END AS outcome,
       count(*) AS line_count, coalesce(sum(d.quantity), 0)::BIGINT AS units,
       coalesce(sum(d.unit_price::DECIMAL(24, 2) * d.quantity * (1 - d.discount)), 0)::DECIMAL(18, 2) AS revenue
FROM order_detail d
LEFT JOIN orders_in_force h ON h.order_id = d.order_id
LEFT JOIN products p ON p.id = d.product_id
GROUP BY 1, 2
