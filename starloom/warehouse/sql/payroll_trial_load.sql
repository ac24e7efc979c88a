WITH first_employees AS (FROM employee ORDER BY emp_no LIMIT 1000),
first_departments AS (FROM departments ORDER BY id LIMIT 1000),
periods AS (
    SELECT collection,
           row_number() OVER (PARTITION BY collection ORDER BY emp_no, from_date, to_date, dept_no) <= 1000 AS is_read,
           emp_no IN (SELECT emp_no FROM first_employees) AND (
               collection IN ('salary', 'title')
               OR lower(rtrim(dept_no, ' ')) IN (SELECT lower(rtrim(code, ' ')) FROM first_departments)
           ) AS is_known
    FROM employee_period
)
SELECT name AS collection, count(is_read) AS source_rows, count(*) FILTER (is_read) AS rows_read,
       count(*) FILTER (is_read AND is_known) AS rows_loaded
FROM unnest(['salary', 'title', 'dept_emp', 'dept_manager']) names (name)
LEFT JOIN periods p ON p.collection = name
GROUP BY name
UNION ALL SELECT 'employee', count(*), least(count(*), 1000), least(count(*), 1000) FROM employee
UNION ALL SELECT 'department', count(*), least(count(*), 1000), least(count(*), 1000) FROM departments
