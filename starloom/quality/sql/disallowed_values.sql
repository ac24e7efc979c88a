SELECT check_name, lower(rtrim(text, ' ')) AS value, count(*) AS records_failed, min(id) AS first_id
FROM (
    SELECT 'rating', rating, film_id, ['g', 'pg', 'pg-13', 'r', 'nc-17'] FROM film
    UNION ALL SELECT 'gender', gender, emp_no, ['f', 'm'] FROM employee
    UNION ALL SELECT 'active', active, id, ['0', '1'] FROM shop_customers
) coded (check_name, text, id, allowed)
WHERE NOT list_contains(allowed, lower(rtrim(text, ' ')))
GROUP BY 1, 2
