SELECT l.order_id, strftime(l.order_date, '%Y%m%d')::INT AS order_date_key, l.customer_id, e.id AS employee_id,
       p.id AS product_id, l.unit_price, l.quantity, l.discount
FROM sales_lines l
LEFT JOIN sellers e ON e.id = l.employee_id
LEFT JOIN products p ON p.id = l.product_id
