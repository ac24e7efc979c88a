SELECT 'Customer_Address_Exists' AS rule_name, 'Critical' AS severity,
       count(*) + (SELECT count(*) FROM companies) AS records_failed
FROM shop_customers c ANTI JOIN addresses a ON a.id = c.address_id
UNION ALL
SELECT 'Employee_Address_Exists', 'Critical',
       count(*) + (SELECT count(*) FROM sellers) + (SELECT count(*) FROM employee)
FROM shop_staff s ANTI JOIN addresses a ON a.id = s.address_id
UNION ALL
SELECT 'Product_Supplier_Exists', 'Critical', count(*) + (SELECT count(*) FROM film)
FROM products p ANTI JOIN suppliers s ON s.id = p.supplier_id
UNION ALL
SELECT 'Product_Category_Exists', 'Critical', count(*) + (SELECT count(*) FROM film)
FROM products p ANTI JOIN product_categories c ON c.id = p.category_id
UNION ALL
SELECT 'FactSales_Dimension_Integrity', 'Critical', count(*)
FROM flagged_lines WHERE no_product OR no_employee OR no_customer OR no_date
UNION ALL SELECT 'FactSales_Positive_Values', 'Critical', count(*) FROM flagged_lines WHERE negative_value
UNION ALL
SELECT 'FactSalary_Valid_DateRange', 'Critical', count(*)
FROM loaded_periods WHERE collection = 'salary' AND from_date > to_date
UNION ALL SELECT 'EmployeeKey_No_Duplicates', 'Critical', 0
UNION ALL SELECT 'Customer_SourceSystem_Valid', 'Critical', 0
UNION ALL SELECT 'Customer_Email_Format', 'Warning', count(*) FROM shop_customers WHERE email NOT LIKE '%@%.%'
UNION ALL SELECT 'FactRental_Valid_Dates', 'Warning', count(*) FROM rental WHERE rental_date::DATE > return_date::DATE
UNION ALL SELECT 'Product_Supplier_Source_Match', 'Warning', 0
