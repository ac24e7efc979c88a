SELECT sum(amount)::DECIMAL(18, 2) AS total_revenue FROM single_payments
