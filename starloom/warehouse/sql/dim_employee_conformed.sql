WITH dates AS (
    SELECT source_system, source_id, max(day) FILTER (field = 'birth_date') AS born,
           max(day) FILTER (field = 'hire_date') AS hired
    FROM read_dates
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY e.id) AS employee_key, 'RENTAL' AS source_system,
       'STAFF:' || e.id AS source_employee_id, e.first_name, e.last_name, NULL AS title, NULL AS gender,
       NULL AS birth_date, NULL AS hire_date, e.email, NULL AS phone, a.id AS address_id, s.id AS store_id,
       NULL AS valid_from_key, 1 AS is_current
FROM shop_staff e
LEFT JOIN addresses a ON a.id = e.address_id
LEFT JOIN stores s ON s.id = e.store_id
UNION ALL
SELECT 1000000000000000 + row_number() OVER (ORDER BY id), 'ORDERS', id::TEXT, first_name, last_name, title, NULL,
       born, hired, photo_path, phone, NULL, NULL, NULL, 1
FROM sellers JOIN dates ON source_system = 'ORDERS' AND source_id = id
UNION ALL
SELECT 2000000000000000 + row_number() OVER (ORDER BY emp_no), 'PAYROLL', emp_no::TEXT, first_name, last_name, NULL,
       gender, born, hired, NULL, NULL, NULL, NULL, strftime(hired, '%Y%m%d')::INT, 1
FROM employee JOIN dates ON source_system = 'PAYROLL' AND source_id = emp_no
