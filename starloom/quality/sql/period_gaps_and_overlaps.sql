SELECT *,
       max(to_date) OVER (
           PARTITION BY collection, emp_no ORDER BY from_date, to_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS covered_until,
       CASE WHEN from_date > covered_until THEN 'gap' ELSE 'overlap' END AS issue,
       CASE issue WHEN 'gap' THEN from_date - covered_until
                  ELSE least(to_date, covered_until) - from_date END::INT AS days
FROM (
    SELECT DISTINCT collection, emp_no, from_date, to_date
    FROM employee_period
    WHERE collection IN ('salary', 'title', 'dept_emp') AND emp_no IS NOT NULL AND from_date < to_date
)
QUALIFY from_date <> covered_until
