SELECT a.id AS actor_id, a.first_name, a.last_name, count(l.film_id) AS film_count
FROM actors a
JOIN actor_links l ON l.actor_id = a.id
GROUP BY ALL
ORDER BY film_count DESC
