SELECT payment_id, date_key, film_key, store_key, inventory_key, 120 AS rental_duration_minutes
FROM film_payments p
JOIN film_keys USING (film_id)
JOIN (SELECT inventory_id, row_number() OVER (ORDER BY inventory_id) AS inventory_key FROM inventory)
    USING (inventory_id)
JOIN store_keys s ON s.id = p.store_id
