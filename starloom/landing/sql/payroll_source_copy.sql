SELECT collection AS table_name, 'copied' AS status, count(*) AS documents,
       coalesce(sum(amount) FILTER (collection = 'salary'), 0)::DOUBLE AS amount_sum,
       min(from_date)::TIMESTAMP AS first_from, max(to_date)::TIMESTAMP AS last_to
FROM employee_period
WHERE lower(collection) <> 'sysdiagrams'
GROUP BY collection
UNION ALL SELECT 'employee', 'copied', count(*), 0, NULL, NULL FROM employee
UNION ALL SELECT 'department', 'copied', count(*), 0, NULL, NULL FROM departments
