WITH periods AS (
    SELECT * REPLACE (coalesce(to_date, DATE '9999-01-01') AS to_date)
    FROM loaded_periods
    WHERE collection <> 'dept_manager' AND from_date IS NOT NULL
),
days AS (SELECT DISTINCT emp_no, unnest([from_date, to_date]) AS day FROM periods),
states AS (
    SELECT d.emp_no, d.day,
           first(p.amount ORDER BY p.from_date DESC, p.amount DESC) FILTER (p.amount IS NOT NULL) AS amount,
           first(p.title ORDER BY p.from_date DESC, p.title DESC) FILTER (p.title IS NOT NULL) AS title,
           first(p.department_id ORDER BY p.from_date DESC, p.department_id DESC)
               FILTER (p.department_id IS NOT NULL) AS department_id
    FROM days d
    LEFT JOIN periods p ON p.emp_no = d.emp_no AND p.from_date <= d.day AND d.day < p.to_date
    GROUP BY d.emp_no, d.day
),
changes AS (
    FROM states
    WINDOW earlier AS (PARTITION BY emp_no ORDER BY day)
    QUALIFY amount IS DISTINCT FROM lag(amount) OVER earlier
         OR title IS DISTINCT FROM lag(title) OVER earlier
         OR department_id IS DISTINCT FROM lag(department_id) OVER earlier
)
SELECT emp_no, day AS valid_from, lead(day) OVER (PARTITION BY emp_no ORDER BY day) AS valid_to, amount, title,
       department_id, (valid_to = DATE '9999-01-01')::INT AS is_current
FROM changes
QUALIFY amount IS NOT NULL OR title IS NOT NULL OR department_id IS NOT NULL
