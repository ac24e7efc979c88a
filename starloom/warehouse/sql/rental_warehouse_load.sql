SELECT r.rental_id,
       strftime(r.rental_date, '%Y%m%d')::INT AS rental_date_key,
       strftime(r.return_date, '%Y%m%d')::INT AS return_date_key,
       'CUST:' || c.id AS customer_ref, 'STAFF:' || e.id AS employee_ref,
       s.id::TEXT AS store_ref, f.film_id::TEXT AS product_ref, r.inventory_id,
       coalesce((SELECT sum(amount) FROM single_payments p WHERE p.rental_id = r.rental_id), 0)::DECIMAL(18, 2)
           AS amount
FROM rental r
LEFT JOIN shop_customers c ON c.id = r.customer_id
LEFT JOIN shop_staff e ON e.id = r.staff_id
LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
LEFT JOIN stores s ON s.id = i.store_id
LEFT JOIN film f ON f.film_id = i.film_id
