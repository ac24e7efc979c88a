SELECT mart, (row_number() OVER (PARTITION BY mart ORDER BY year, month, product_id))::INT AS position,
       count(*) OVER (PARTITION BY mart) AS mart_rows, year, month, product_id,
       revenue::DECIMAL(18, 2) AS total_revenue, payroll::DECIMAL(18, 2) AS total_payroll
FROM (
    SELECT 'sales' AS mart, year, month, product_id, coalesce(net_revenue, 0) AS revenue, NULL AS payroll
    FROM product_months
    UNION ALL SELECT 'finance', year, month, NULL, net, payroll FROM finance_months
)
QUALIFY position <= 10
