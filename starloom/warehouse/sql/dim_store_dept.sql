SELECT row_number() OVER (ORDER BY s.id) AS store_dept_key, 'RENTAL' AS source_system, s.id::TEXT AS source_org_id,
       'STORE' AS org_type, 'Store ' || s.id AS org_name, a.id AS address_id
FROM stores s
LEFT JOIN addresses a ON a.id = s.address_id
