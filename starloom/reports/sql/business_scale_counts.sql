SELECT (SELECT count(*) FROM shop_customers) AS total_customers, (SELECT count(*) FROM film) AS total_films
