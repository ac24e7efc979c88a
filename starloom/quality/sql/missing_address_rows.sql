SELECT CASE collection WHEN 'customer' THEN 'Customer_Address_Exists' ELSE 'Employee_Address_Exists' END AS rule_name,
       'RENTAL' AS source_system, id AS source_id,
       CASE WHEN address_id IS NULL THEN 'null_reference' ELSE 'unknown_reference' END AS cause, address_id
FROM shop_master m
WHERE collection IN ('customer', 'staff') AND NOT EXISTS (FROM addresses a WHERE a.id = m.address_id)
UNION ALL SELECT 'Customer_Address_Exists', 'ORDERS', id, 'not_in_source', NULL FROM companies
UNION ALL SELECT 'Employee_Address_Exists', 'ORDERS', id, 'not_in_source', NULL FROM sellers
UNION ALL SELECT 'Employee_Address_Exists', 'PAYROLL', emp_no, 'not_in_source', NULL FROM employee
