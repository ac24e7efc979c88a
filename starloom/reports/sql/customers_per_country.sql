SELECT min(a.country) AS country, count(*) AS customer_count
FROM shop_customers c
JOIN placed_addresses a ON a.id = c.address_id AND a.has_country
GROUP BY lower(rtrim(a.country, ' '))
ORDER BY customer_count DESC
