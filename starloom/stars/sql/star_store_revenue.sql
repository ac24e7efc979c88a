SELECT p.payment_id, p.date_key, s.store_key, c.customer_key, p.amount
FROM till_payments p
JOIN store_keys s ON s.id = p.store_id
JOIN (SELECT id, row_number() OVER (ORDER BY id) AS customer_key FROM shop_customers) c ON c.id = p.customer_id
