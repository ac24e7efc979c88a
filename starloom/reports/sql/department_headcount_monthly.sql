SELECT g.id AS department_id, g.month_start,
       count(DISTINCT p.emp_no) FILTER (p.collection = 'dept_emp') AS headcount,
       count(DISTINCT p.emp_no) FILTER (p.collection = 'dept_manager') AS managers
FROM (
    SELECT id, unnest(generate_series(DATE '2013-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM departments
) g
LEFT JOIN loaded_periods p
       ON p.department_id = g.id AND p.from_date <= g.month_start AND coalesce(p.to_date, 'infinity') > g.month_start
GROUP BY g.id, g.month_start
