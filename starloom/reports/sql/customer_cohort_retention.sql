WITH transactions (source_system, customer_id, day) AS (
    SELECT 'RENTAL', customer_id, rental_date FROM rental
    WHERE rental_date IS NOT NULL AND customer_id IN (SELECT id FROM shop_customers)
    UNION ALL
    SELECT 'ORDERS', customer_id, order_date FROM dated_lines
    WHERE customer_id IS NOT NULL GROUP BY order_id, customer_id, order_date
),
members AS (
    SELECT source_system, customer_id, date_trunc('month', min(day))::DATE AS cohort_month
    FROM transactions GROUP BY source_system, customer_id
),
cohorts AS (SELECT source_system, cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT source_system, cohort_month, date_diff('month', cohort_month, day::DATE)::INT AS months_since,
       count(*) AS transactions, count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM transactions JOIN members USING (source_system, customer_id) JOIN cohorts USING (source_system, cohort_month)
GROUP BY source_system, cohort_month, months_since, cohort_size
