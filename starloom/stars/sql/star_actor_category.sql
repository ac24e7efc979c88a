SELECT actor_key, category_key, film_key, 20050101 AS date_key
FROM castings
JOIN film_keys USING (film_id)
JOIN (SELECT id AS actor_id, row_number() OVER (ORDER BY id) AS actor_key FROM actors) USING (actor_id)
JOIN (SELECT id AS category_id, row_number() OVER (ORDER BY id) AS category_key FROM film_categories)
    USING (category_id)
