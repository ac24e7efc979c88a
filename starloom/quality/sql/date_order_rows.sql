SELECT rule_name, source_id, strftime(began, '%Y%m%d')::INT AS start_key, strftime(ended, '%Y%m%d')::INT AS end_key,
       (began - ended)::INT AS days_reversed
FROM (
    SELECT 'FactSalary_Valid_DateRange', emp_no, from_date, to_date FROM loaded_periods WHERE collection = 'salary'
    UNION ALL SELECT 'FactRental_Valid_Dates', rental_id, rental_date::DATE, return_date::DATE FROM rental
) spans (rule_name, source_id, began, ended)
WHERE began > ended
