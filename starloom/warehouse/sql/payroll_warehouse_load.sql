SELECT collection AS fact, emp_no, department_id, strftime(from_date, '%Y%m%d')::INT AS valid_from_key,
       strftime(to_date, '%Y%m%d')::INT AS valid_to_key, amount, title
FROM loaded_periods
