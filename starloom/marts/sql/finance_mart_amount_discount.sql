SELECT year, month, month_name, reduced::DECIMAL(18, 2) AS total_revenue, payroll::DECIMAL(18, 2) AS total_payroll,
       (reduced - payroll)::DECIMAL(18, 2) AS profit
FROM finance_months
