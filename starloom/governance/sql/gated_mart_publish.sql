WITH checked AS (
    SELECT *, no_product OR no_employee OR no_customer OR no_date OR negative_value AS bad FROM flagged_lines
)
SELECT product_id, year, month, count(*) AS line_count, coalesce(sum(net), 0)::DECIMAL(18, 2) AS total_revenue,
       CASE WHEN EXISTS (FROM checked WHERE bad) THEN 1 ELSE 2 END AS published_by_run
FROM checked
WHERE NOT bad
GROUP BY product_id, year, month
