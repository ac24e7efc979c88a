SELECT 'payment' AS collection, payment_id AS source_id, 'no_date' AS reason, NULL::BIGINT AS missing_id
FROM single_payments WHERE payment_date IS NULL
UNION ALL
SELECT 'payment', payment_id, 'unknown_customer', customer_id
FROM single_payments p ANTI JOIN shop_customers c ON c.id = p.customer_id
UNION ALL
SELECT 'payment', payment_id, 'unknown_staff', staff_id
FROM single_payments p ANTI JOIN shop_staff s ON s.id = p.staff_id
UNION ALL
SELECT 'payment', payment_id, 'unknown_staff_store', s.store_id
FROM single_payments p JOIN shop_staff s ON s.id = p.staff_id ANTI JOIN stores t ON t.id = s.store_id
UNION ALL
SELECT 'payment', payment_id, 'unknown_inventory_store', i.store_id
FROM single_payments JOIN rental USING (rental_id) JOIN inventory i USING (inventory_id) JOIN film USING (film_id)
ANTI JOIN stores t ON t.id = i.store_id
UNION ALL
SELECT 'film_category', l.id, 'unknown_category', l.category_id
FROM category_links l JOIN film USING (film_id) ANTI JOIN film_categories c ON c.id = l.category_id
UNION ALL
SELECT 'film_actor', l.id, 'unknown_actor', l.actor_id
FROM actor_links l JOIN film USING (film_id) ANTI JOIN actors a ON a.id = l.actor_id
WHERE l.film_id IN (SELECT film_id FROM category_links)
