SELECT product_id, category_id, year, month, month_name, gross_revenue::DECIMAL(18, 2) AS total_revenue,
       units AS total_units_sold, mean_price::DECIMAL(18, 2) AS avg_price,
       discounts::DECIMAL(18, 2) AS total_discount_amount
FROM product_months
