SELECT strftime(day, '%Y%m%d')::INT AS date_key, day AS full_date, arg_min(label, turn) AS added_by
FROM (
    SELECT 1 AS turn, 'RENTAL' AS label, unnest([rental_date, return_date])::DATE AS day FROM rental
    UNION ALL SELECT 2, 'ORDERS', order_date::DATE FROM order_header
    UNION ALL SELECT 3, 'PAYROLL', unnest([from_date, to_date]) FROM employee_period
)
WHERE day IS NOT NULL
GROUP BY day
