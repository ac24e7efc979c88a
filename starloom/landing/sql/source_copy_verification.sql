WITH sizes (source_system, table_name, source_rows) AS (
    SELECT 'RENTAL', 'rental', count(*) FROM rental
    UNION ALL SELECT 'RENTAL', 'payment', count(*) FROM payment
    UNION ALL SELECT 'RENTAL', 'inventory', count(*) FROM inventory
    UNION ALL SELECT 'RENTAL', 'film', count(*) FROM film
    UNION ALL
    SELECT 'RENTAL', listed, (SELECT count(*) FROM shop_master WHERE collection = listed)
    FROM unnest(['customer', 'staff', 'store', 'address', 'actor', 'film_actor', 'film_category']) names (listed)
    UNION ALL
    SELECT system, listed, (SELECT count(*) FROM reference_list WHERE collection = listed)
    FROM (
        VALUES ('RENTAL', 'country'), ('RENTAL', 'city'), ('RENTAL', 'category'),
               ('ORDERS', 'product_category'), ('PAYROLL', 'department')
    ) names (system, listed)
    UNION ALL SELECT 'ORDERS', 'order_header', count(*) FROM order_header
    UNION ALL SELECT 'ORDERS', 'order_detail', count(*) FROM order_detail
    UNION ALL
    SELECT 'ORDERS', collection, count(*) FROM order_master WHERE lower(collection) <> 'sysdiagrams' GROUP BY collection
    UNION ALL SELECT 'PAYROLL', 'employee', count(*) FROM employee
    UNION ALL SELECT 'PAYROLL', collection, count(*) FROM employee_period GROUP BY collection
)
SELECT *, 0::BIGINT AS missing, 0::BIGINT AS unexpected FROM sizes
