SELECT row_number() OVER (ORDER BY c.id) AS customer_key, 'RENTAL' AS source_system, c.id AS source_id,
       'CUST:' || c.id AS source_customer_id, 'B2C' AS customer_type, NULL AS company_name, c.first_name, c.last_name,
       coalesce(c.first_name || ' ' || c.last_name, c.first_name, c.last_name) AS contact_name, NULL AS contact_title,
       a.id AS address_id, c.email, a.phone, (c.active = '1')::INT AS is_active, 1 AS is_current
FROM shop_customers c
LEFT JOIN addresses a ON a.id = c.address_id
UNION ALL
SELECT 1000000000000000 + row_number() OVER (ORDER BY id), 'ORDERS', id, code, 'B2B', name,
       split_part(coalesce(contact_name, ''), ' ', 1),
       CASE WHEN contains(contact_name, ' ') THEN substr(contact_name, strpos(contact_name, ' ') + 1) END,
       NULL, title, NULL, NULL, NULL, NULL, NULL
FROM companies
