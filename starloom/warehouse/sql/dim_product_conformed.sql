SELECT row_number() OVER (ORDER BY film_id) AS product_key, 'RENTAL' AS source_system,
       film_id::TEXT AS source_product_id, 'FILM' AS product_type, title AS film_title,
       description AS film_description, release_year, rating, NULL AS product_name, NULL AS category_id,
       NULL AS category_name, NULL AS supplier_id, NULL AS supplier_name, NULL AS unit_price, NULL AS discontinued
FROM film
UNION ALL
SELECT 1000000000000000 + row_number() OVER (ORDER BY p.id), 'ORDERS', p.id::TEXT, NULL, NULL, NULL, NULL, NULL, p.name,
       c.id, c.name, s.id, s.name, try_cast(p.unit_price::TEXT AS DECIMAL(18, 4)), coalesce(p.discontinued, false)::INT
FROM products p
LEFT JOIN product_categories c ON c.id = p.category_id
LEFT JOIN suppliers s ON s.id = p.supplier_id
