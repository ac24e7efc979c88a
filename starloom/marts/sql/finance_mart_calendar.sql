SELECT year, month, c.month_name, coalesce(gross, 0)::DECIMAL(18, 2) AS total_revenue,
       coalesce(payroll, 0)::DECIMAL(18, 2) AS total_payroll, coalesce(gross - payroll, 0)::DECIMAL(18, 2) AS profit
FROM (SELECT DISTINCT year(day)::INT AS year, month(day)::INT AS month, monthname(day) AS month_name FROM used_days) c
LEFT JOIN finance_months USING (year, month)
