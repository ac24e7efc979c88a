SELECT table_name, row_count, nullif(row_count, 0) AS max_key
FROM (
    SELECT unnest(['dim_store', 'dim_store_rentals']) AS table_name, count(*) AS row_count FROM stores
    UNION ALL SELECT unnest(['dim_film', 'dim_film_actor']), count(*) FROM film
    UNION ALL SELECT 'dim_customer', count(*) FROM shop_customers
    UNION ALL SELECT 'dim_inventory', count(*) FROM inventory
    UNION ALL SELECT 'dim_actor', count(*) FROM actors
    UNION ALL SELECT 'dim_category', count(*) FROM film_categories
    UNION ALL SELECT 'fact_store_revenue', count(*) FROM till_payments
    UNION ALL SELECT 'fact_film_rentals', count(*) FROM film_payments
    UNION ALL SELECT 'fact_actor_category', count(*) FROM castings
)
UNION ALL
SELECT 'dim_date', count(*), max(date_key)
FROM (SELECT date_key FROM till_payments UNION SELECT date_key FROM film_payments UNION SELECT 20050101)
