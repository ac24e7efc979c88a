SELECT order_id, product_id, unit_price, quantity, discount, no_product, no_employee, no_customer, no_date,
       negative_value
FROM flagged_lines
WHERE no_product OR no_employee OR no_customer OR no_date OR negative_value
