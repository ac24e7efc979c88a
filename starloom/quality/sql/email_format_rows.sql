SELECT id AS customer_id, email, CASE WHEN email LIKE '%@%' THEN 'no_dot_after_at' ELSE 'no_at_sign' END AS cause
FROM shop_customers
WHERE email NOT LIKE '%@%.%'
