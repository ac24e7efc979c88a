SELECT 'dim_address' AS table_name, 'RENTAL' AS source_system, count(*) AS row_count FROM addresses
UNION ALL SELECT 'dim_store_dept', 'RENTAL', count(*) FROM stores
UNION ALL SELECT 'dim_employee', 'RENTAL', count(*) FROM shop_staff
UNION ALL SELECT 'dim_product', 'RENTAL', count(*) FROM film
UNION ALL SELECT 'dim_customer', 'RENTAL', count(*) FROM shop_customers
UNION ALL SELECT 'fact_rental', 'RENTAL', count(*) FROM rental
UNION ALL SELECT 'dim_category', 'ORDERS', count(*) FROM product_categories
UNION ALL SELECT 'dim_supplier', 'ORDERS', count(*) FROM suppliers
UNION ALL SELECT 'dim_product', 'ORDERS', count(*) FROM products
UNION ALL SELECT 'dim_employee', 'ORDERS', count(*) FROM sellers
UNION ALL SELECT 'dim_customer', 'ORDERS', count(*) FROM companies
UNION ALL SELECT 'fact_sales', 'ORDERS', count(*) FROM sales_lines
UNION ALL SELECT 'dim_department', 'PAYROLL', count(*) FROM departments
UNION ALL SELECT 'dim_employee', 'PAYROLL', count(*) FROM employee
UNION ALL SELECT 'fact_salary', 'PAYROLL', count(*) FROM loaded_periods WHERE collection = 'salary'
UNION ALL SELECT 'fact_employee_titles', 'PAYROLL', count(*) FROM loaded_periods WHERE collection = 'title'
UNION ALL SELECT 'fact_dept_assignment', 'PAYROLL', count(*) FROM loaded_periods WHERE collection = 'dept_emp'
UNION ALL SELECT 'fact_dept_manager', 'PAYROLL', count(*) FROM loaded_periods WHERE collection = 'dept_manager'
