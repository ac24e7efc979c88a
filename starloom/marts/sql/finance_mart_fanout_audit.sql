WITH paired AS (
    SELECT coalesce(l.year, s.year) AS year, coalesce(l.month, s.month) AS month,
           coalesce(sum(l.gross), 0) AS revenue, coalesce(sum(s.amount), 0) AS payroll
    FROM dated_lines l
    FULL JOIN dated_salaries s ON s.from_date = l.order_date::DATE
    GROUP BY 1, 2
)
SELECT year, month, f.gross::DECIMAL(18, 2) AS total_revenue, f.payroll::DECIMAL(18, 2) AS total_payroll,
       p.revenue::DECIMAL(28, 2) AS legacy_revenue, p.payroll::DECIMAL(28, 2) AS legacy_payroll,
       (p.revenue - p.payroll)::DECIMAL(28, 2) AS legacy_profit
FROM finance_months f
JOIN paired p USING (year, month)
