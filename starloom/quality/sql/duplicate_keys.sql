WITH key_groups AS (
    SELECT 'payment' AS check_name, count(*) AS size FROM payment GROUP BY payment_id
    UNION ALL SELECT 'order_header', count(*) FROM order_header GROUP BY order_id
    UNION ALL SELECT 'order_detail', count(*) FROM order_detail GROUP BY order_id, product_id
    UNION ALL SELECT 'employee', count(*) FROM employee GROUP BY emp_no
    UNION ALL SELECT 'salary', count(*) FROM employee_period WHERE collection = 'salary' GROUP BY emp_no, from_date
    UNION ALL SELECT 'customer_code', count(*) FROM companies GROUP BY lower(rtrim(code, ' '))
)
SELECT check_name, coalesce(sum(size), 0)::BIGINT AS records_checked, count(*) FILTER (size > 1) AS duplicate_keys,
       coalesce(sum(size - 1), 0)::BIGINT AS surplus_rows, coalesce(max(size), 0) AS largest_group
FROM unnest(['payment', 'order_header', 'order_detail', 'employee', 'salary', 'customer_code']) checks (check_name)
LEFT JOIN key_groups USING (check_name)
GROUP BY check_name
