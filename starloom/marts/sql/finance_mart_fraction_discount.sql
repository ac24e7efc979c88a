SELECT year, month, month_name, net::DECIMAL(18, 2) AS total_revenue, payroll::DECIMAL(18, 2) AS total_payroll,
       (net - payroll)::DECIMAL(18, 2) AS profit
FROM finance_months
