SELECT product_id, category_id, year, month, month_name,
       coalesce(reduced_revenue, 0)::DECIMAL(18, 2) AS total_revenue,
       coalesce(units, 0) AS total_units_sold,
       coalesce(mean_price, 0)::DECIMAL(18, 2) AS avg_price,
       coalesce(discounts, 0)::DECIMAL(18, 2) AS total_discount_amount
FROM product_months
