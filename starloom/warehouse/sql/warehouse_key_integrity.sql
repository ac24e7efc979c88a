WITH members_referred_to (table_name, keys) AS (
    SELECT 'dim_store_dept', MAP {'address_key': a.id} FROM stores s LEFT JOIN addresses a ON a.id = s.address_id
    UNION ALL
    SELECT 'dim_customer', MAP {'address_key': a.id} FROM shop_customers c LEFT JOIN addresses a ON a.id = c.address_id
    UNION ALL
    SELECT 'dim_customer', MAP {} FROM companies
    UNION ALL
    SELECT 'dim_employee', MAP {'address_key': a.id, 'store_dept_key': s.id}
    FROM shop_staff e LEFT JOIN addresses a ON a.id = e.address_id LEFT JOIN stores s ON s.id = e.store_id
    UNION ALL
    SELECT 'dim_employee', MAP {'manager_key': m.id} FROM sellers e LEFT JOIN sellers m ON m.id = e.reports_to
    UNION ALL
    SELECT 'dim_employee', MAP {'valid_from_key': epoch(day)::BIGINT}
    FROM read_dates WHERE source_system = 'PAYROLL' AND field = 'hire_date'
    UNION ALL
    SELECT 'dim_product', MAP {} FROM film
    UNION ALL
    SELECT 'dim_product', MAP {'category_key': c.id, 'supplier_key': s.id}
    FROM products p LEFT JOIN product_categories c ON c.id = p.category_id LEFT JOIN suppliers s ON s.id = p.supplier_id
    UNION ALL
    SELECT 'fact_rental', MAP {
        'rental_date_key': epoch(r.rental_date::DATE)::BIGINT, 'return_date_key': epoch(r.return_date::DATE)::BIGINT,
        'customer_key': c.id, 'employee_key': e.id, 'store_dept_key': s.id, 'product_key': f.film_id
    }
    FROM rental r
    LEFT JOIN shop_customers c ON c.id = r.customer_id
    LEFT JOIN shop_staff e ON e.id = r.staff_id
    LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
    LEFT JOIN stores s ON s.id = i.store_id
    LEFT JOIN film f ON f.film_id = i.film_id
    UNION ALL
    SELECT 'fact_sales', MAP {
        'order_date_key': epoch(l.order_date::DATE)::BIGINT,
        'customer_key': l.customer_id, 'employee_key': e.id, 'product_key': p.id
    }
    FROM sales_lines l LEFT JOIN sellers e ON e.id = l.employee_id LEFT JOIN products p ON p.id = l.product_id
    UNION ALL
    SELECT CASE collection WHEN 'salary' THEN 'fact_salary' WHEN 'title' THEN 'fact_employee_titles'
                           WHEN 'dept_emp' THEN 'fact_dept_assignment' ELSE 'fact_dept_manager' END,
           MAP {
               'employee_key': emp_no, 'department_key': department_id,
               'valid_from_key': epoch(from_date)::BIGINT, 'valid_to_key': epoch(to_date)::BIGINT
           }
    FROM loaded_periods
),
declared (table_name, key_columns) AS (
    VALUES ('dim_store_dept', 'address'),
           ('dim_customer', 'address'),
           ('dim_employee', 'address store_dept manager valid_from valid_to'),
           ('dim_product', 'category supplier'),
           ('fact_rental', 'rental_date return_date customer employee store_dept product'),
           ('fact_sales', 'order_date customer employee product'),
           ('fact_salary', 'employee valid_from valid_to'),
           ('fact_employee_titles', 'employee valid_from valid_to'),
           ('fact_dept_assignment', 'employee department valid_from valid_to'),
           ('fact_dept_manager', 'employee department valid_from valid_to')
)
SELECT d.table_name, key_column, count(keys) - count(keys[key_column]) AS null_rows,
       0::BIGINT AS dangling_rows, 0::BIGINT AS ambiguous_rows, count(DISTINCT keys[key_column]) AS members_used
FROM (SELECT table_name, unnest(string_split(key_columns, ' ')) || '_key' AS key_column FROM declared) d
LEFT JOIN members_referred_to m ON m.table_name = d.table_name
GROUP BY d.table_name, key_column
