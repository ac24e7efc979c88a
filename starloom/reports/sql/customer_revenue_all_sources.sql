SELECT 'RENTAL' AS source_system, c.id AS customer_id, count(DISTINCT r.rental_id) AS transactions,
       coalesce(sum(p.amount), 0)::DECIMAL(18, 2) AS revenue,
       min(r.rental_date)::DATE AS first_day, max(r.rental_date)::DATE AS last_day
FROM shop_customers c
LEFT JOIN rental r ON r.customer_id = c.id
LEFT JOIN single_payments p ON p.rental_id = r.rental_id
GROUP BY c.id
UNION ALL
SELECT 'ORDERS', c.id, count(DISTINCT l.order_id), coalesce(sum(l.net), 0)::DECIMAL(18, 2),
       min(l.order_date)::DATE, max(l.order_date)::DATE
FROM companies c
LEFT JOIN sales_lines l ON l.customer_id = c.id
GROUP BY c.id
