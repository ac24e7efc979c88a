WITH placed_stores AS (
    SELECT s.id, a.address, a.city, a.country FROM stores s JOIN placed_addresses a ON a.id = s.address_id
)
SELECT table_name, column_name, source_id, length(rtrim(text, ' '))::INT AS value_length, max_length
FROM (
    SELECT 'dim_customer', 'first_name', id, first_name, 50 FROM shop_customers
    UNION ALL SELECT 'dim_customer', 'last_name', id, last_name, 50 FROM shop_customers
    UNION ALL SELECT 'dim_customer', 'email', id, email, 100 FROM shop_customers
    UNION ALL SELECT 'dim_actor', 'first_name', id, first_name, 50 FROM actors
    UNION ALL SELECT 'dim_actor', 'last_name', id, last_name, 50 FROM actors
    UNION ALL SELECT 'dim_film', 'title', film_id, title, 100 FROM film
    UNION ALL SELECT 'dim_film', 'rating', film_id, rating, 10 FROM film
    UNION ALL SELECT 'dim_category', 'name', id, name, 50 FROM film_categories
    UNION ALL SELECT 'dim_store', 'address', id, address, 100 FROM placed_stores
    UNION ALL SELECT 'dim_store', 'city', id, city, 50 FROM placed_stores
    UNION ALL SELECT 'dim_store', 'country', id, country, 50 FROM placed_stores
) texts (table_name, column_name, source_id, text, max_length)
WHERE value_length > max_length
