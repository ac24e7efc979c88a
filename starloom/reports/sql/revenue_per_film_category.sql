SELECT min(c.name) AS category_name, sum(amount)::DECIMAL(18, 2) AS total_revenue
FROM single_payments JOIN rental USING (rental_id) JOIN inventory USING (inventory_id) JOIN film USING (film_id)
JOIN category_links l USING (film_id)
JOIN film_categories c ON c.id = l.category_id
GROUP BY lower(rtrim(c.name, ' '))
ORDER BY total_revenue DESC
