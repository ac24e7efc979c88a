SELECT year, department_id, count(*) AS salary_rows, count(DISTINCT emp_no) AS employees,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total_payroll
FROM (
    SELECT s.*, (
        SELECT a.department_id
        FROM loaded_periods a
        WHERE a.collection = 'dept_emp' AND a.emp_no = s.emp_no AND a.from_date <= s.from_date
          AND (a.to_date > s.from_date OR a.to_date IS NULL)
        ORDER BY a.from_date DESC, a.department_id
        LIMIT 1
    ) AS department_id
    FROM dated_salaries s
)
GROUP BY year, department_id
