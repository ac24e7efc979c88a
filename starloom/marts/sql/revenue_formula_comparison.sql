SELECT year, month,
       coalesce(sum(net), 0)::DECIMAL(18, 2) AS revenue_fraction,
       coalesce(sum(gross - discount), 0)::DECIMAL(18, 2) AS revenue_amount,
       coalesce(sum(gross), 0)::DECIMAL(18, 2) AS revenue_gross,
       (greatest(revenue_fraction, revenue_amount, revenue_gross)
        - least(revenue_fraction, revenue_amount, revenue_gross))::DECIMAL(18, 2) AS spread
FROM dated_lines
GROUP BY year, month
