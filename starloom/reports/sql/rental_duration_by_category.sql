SELECT category_id, year(rental_date)::INT AS year, count(*) AS rentals,
       count(*) FILTER (return_date IS NULL) AS not_returned, avg(minutes) AS avg_minutes,
       max(minutes) AS max_minutes, count(*) FILTER (minutes > rental_duration::BIGINT * 1440) AS overdue
FROM (
    SELECT *, CASE WHEN return_date >= rental_date THEN date_sub('minute', rental_date, return_date) END AS minutes
    FROM rental
)
JOIN inventory USING (inventory_id)
JOIN film USING (film_id)
JOIN (SELECT DISTINCT film_id, category_id FROM category_links) USING (film_id)
WHERE rental_date IS NOT NULL AND category_id IN (SELECT id FROM film_categories)
GROUP BY 1, 2
