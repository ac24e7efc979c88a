SELECT 1000000000000000 + row_number() OVER (ORDER BY id) AS supplier_key, 'ORDERS' AS source_system, id AS source_id,
       name AS company_name, contact_name, title AS contact_title, address, city, region, postal_code, country, phone
FROM suppliers
