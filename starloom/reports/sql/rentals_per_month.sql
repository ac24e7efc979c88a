SELECT year(rental_date)::INT AS year, month(rental_date)::INT AS month, count(*) AS rental_count
FROM rental
GROUP BY ALL
ORDER BY ALL NULLS FIRST
