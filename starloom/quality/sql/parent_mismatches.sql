SELECT 'payer_is_renter' AS check_name, p.payment_id AS source_id, p.customer_id AS own_value,
       r.customer_id AS parent_value
FROM single_payments p JOIN rental r USING (rental_id)
WHERE p.customer_id <> r.customer_id
UNION ALL
SELECT 'staff_at_copy_store', r.rental_id, s.store_id, i.store_id
FROM rental r JOIN inventory i USING (inventory_id) JOIN shop_staff s ON s.id = r.staff_id
WHERE s.store_id <> i.store_id
