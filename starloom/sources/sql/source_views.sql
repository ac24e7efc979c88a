-- What the raw extracts mean, for the statements that cross-check the jobs. A view may use those above it.

CREATE VIEW shop_customers AS SELECT * FROM shop_master WHERE collection = 'customer';
CREATE VIEW shop_staff AS SELECT * FROM shop_master WHERE collection = 'staff';
CREATE VIEW stores AS SELECT * FROM shop_master WHERE collection = 'store';
CREATE VIEW addresses AS SELECT * FROM shop_master WHERE collection = 'address';
CREATE VIEW actors AS SELECT * FROM shop_master WHERE collection = 'actor';
CREATE VIEW actor_links AS SELECT * FROM shop_master WHERE collection = 'film_actor';
CREATE VIEW category_links AS SELECT * FROM shop_master WHERE collection = 'film_category';
CREATE VIEW products AS SELECT * FROM order_master WHERE collection = 'product';
CREATE VIEW suppliers AS SELECT * FROM order_master WHERE collection = 'supplier';
CREATE VIEW sellers AS SELECT * FROM order_master WHERE collection = 'employee';
CREATE VIEW companies AS SELECT * FROM order_master WHERE collection = 'customer';
CREATE VIEW countries AS SELECT * FROM reference_list WHERE collection = 'country';
CREATE VIEW cities AS SELECT * FROM reference_list WHERE collection = 'city';
CREATE VIEW film_categories AS SELECT * FROM reference_list WHERE collection = 'category';
CREATE VIEW product_categories AS SELECT * FROM reference_list WHERE collection = 'product_category';
CREATE VIEW departments AS SELECT * FROM reference_list WHERE collection = 'department';
CREATE VIEW registered_rules AS SELECT * FROM reference_list WHERE collection = 'rule';

CREATE VIEW single_payments AS SELECT DISTINCT * FROM payment;
CREATE VIEW single_events AS SELECT DISTINCT * FROM run_log;

CREATE VIEW placed_addresses AS
SELECT a.*, ci.name AS city, co.name AS country, co.id IS NOT NULL AS has_country
FROM addresses a
LEFT JOIN cities ci ON ci.id = a.city_id
LEFT JOIN countries co ON co.id = ci.country_id;

CREATE VIEW store_keys AS SELECT id, row_number() OVER (ORDER BY id) AS store_key FROM stores;
CREATE VIEW film_keys AS SELECT film_id, row_number() OVER (ORDER BY film_id) AS film_key FROM film;

CREATE VIEW till_payments AS
SELECT p.*, strftime(p.payment_date, '%Y%m%d')::INT AS date_key, s.store_id
FROM single_payments p
JOIN shop_staff s ON s.id = p.staff_id
WHERE p.payment_date IS NOT NULL
  AND p.customer_id IN (SELECT id FROM shop_customers)
  AND s.store_id IN (SELECT id FROM stores);

CREATE VIEW film_payments AS
SELECT p.payment_id, strftime(p.payment_date, '%Y%m%d')::INT AS date_key, i.*
FROM single_payments p
JOIN rental r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
WHERE p.payment_date IS NOT NULL AND i.film_id IN (SELECT film_id FROM film) AND i.store_id IN (SELECT id FROM stores);

CREATE VIEW castings AS
SELECT f.film_id, a.id AS actor_id, a.first_name, a.last_name, c.id AS category_id, c.name AS category_name
FROM film f
JOIN actor_links al ON al.film_id = f.film_id
JOIN category_links cl ON cl.film_id = f.film_id
JOIN actors a ON a.id = al.actor_id
JOIN film_categories c ON c.id = cl.category_id;

CREATE VIEW orders_in_force AS
SELECT * FROM order_header QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY doc_id DESC) = 1;

CREATE VIEW sales_lines AS
SELECT d.*, h.order_date, h.employee_id, c.id AS customer_id,
       year(h.order_date)::INT AS year, month(h.order_date)::INT AS month,
       d.unit_price::DECIMAL(24, 2) * d.quantity AS gross, gross * (1 - d.discount) AS net
FROM order_detail d
JOIN orders_in_force h ON h.order_id = d.order_id
LEFT JOIN (SELECT lower(rtrim(code, ' ')) AS code, min(id) AS id FROM companies GROUP BY 1) c
       ON c.code = lower(rtrim(h.customer_code, ' '));

CREATE VIEW dated_lines AS SELECT * FROM sales_lines WHERE order_date IS NOT NULL;

CREATE VIEW product_lines AS
SELECT l.*, p.name AS product_name, p.supplier_id, c.id AS category_id
FROM dated_lines l
JOIN products p ON p.id = l.product_id
LEFT JOIN product_categories c ON c.id = p.category_id;

-- The mean price is worked out in whole cents, as dividing decimals would go through a double.
CREATE VIEW product_months AS
SELECT product_id, category_id, year, month, monthname(min(order_date)) AS month_name,
       sum(gross) AS gross_revenue, sum(net) AS net_revenue, sum(gross - discount) AS reduced_revenue,
       sum(quantity)::BIGINT AS units, sum(gross * discount) AS given_away, sum(discount) AS discounts,
       sum((unit_price * 100)::BIGINT) AS price_cents,
       (sign(price_cents) * ((2 * abs(price_cents) + count(unit_price)) // (2 * nullif(count(unit_price), 0))))::BIGINT
           * 0.01 AS mean_price
FROM product_lines
GROUP BY product_id, category_id, year, month;

CREATE VIEW flagged_lines AS
SELECT l.*,
       NOT EXISTS (FROM products p WHERE p.id = l.product_id) AS no_product,
       NOT EXISTS (FROM sellers e WHERE e.id = l.employee_id) AS no_employee,
       l.customer_id IS NULL AS no_customer,
       l.order_date IS NULL AS no_date,
       coalesce(l.quantity < 0 OR l.unit_price < 0 OR l.discount < 0, false) AS negative_value
FROM sales_lines l;

CREATE VIEW loaded_periods AS
SELECT p.collection, p.emp_no, p.from_date, p.to_date, d.id AS department_id,
       CASE WHEN p.collection = 'salary' THEN p.amount END AS amount,
       CASE WHEN p.collection = 'title' THEN p.title END AS title
FROM employee_period p
LEFT JOIN (SELECT lower(rtrim(code, ' ')) AS code, min(id) AS id FROM departments GROUP BY 1) d
       ON d.code = lower(rtrim(p.dept_no, ' ')) AND p.collection IN ('dept_emp', 'dept_manager')
WHERE p.emp_no IN (SELECT emp_no FROM employee) AND (p.collection IN ('salary', 'title') OR d.id IS NOT NULL);

CREATE VIEW dated_salaries AS
SELECT emp_no, from_date, amount, year(from_date)::INT AS year, month(from_date)::INT AS month
FROM loaded_periods
WHERE collection = 'salary' AND from_date IS NOT NULL;

CREATE VIEW finance_months AS
SELECT year, month, monthname(make_date(year, month, 1)) AS month_name, coalesce(payroll, 0) AS payroll,
       coalesce(s.gross, 0) AS gross, coalesce(s.net, 0) AS net, coalesce(s.reduced, 0) AS reduced
FROM (
    SELECT year, month, sum(gross) AS gross, sum(net) AS net, sum(gross - discount) AS reduced
    FROM dated_lines GROUP BY year, month
) s
FULL JOIN (SELECT year, month, sum(amount) AS payroll FROM dated_salaries GROUP BY year, month) USING (year, month);

CREATE VIEW read_dates AS
SELECT source_system, source_id, field, text,
       CASE WHEN bare LIKE '0000%' THEN NULL
            WHEN regexp_full_match(bare, '\d{8}')
            THEN try_cast(bare[1:4] || '-' || bare[5:6] || '-' || bare[7:8] AS DATE)
            WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d'
                 || '([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
            THEN try_cast(bare[1:10] AS DATE)
       END AS day
FROM (
    SELECT *, regexp_replace(text, '^\{\s*"\$date"\s*:\s*"([^"]*)"\s*\}$', '\1') AS bare
    FROM (
        SELECT 'PAYROLL', emp_no, 'birth_date', birth_date FROM employee
        UNION ALL SELECT 'PAYROLL', emp_no, 'hire_date', hire_date FROM employee
        UNION ALL SELECT 'ORDERS', id, 'birth_date', birth_date FROM sellers
        UNION ALL SELECT 'ORDERS', id, 'hire_date', hire_date FROM sellers
    ) texts (source_system, source_id, field, text)
);

CREATE VIEW used_days AS
SELECT day FROM (
    SELECT unnest([rental_date, return_date])::DATE AS day FROM rental
    UNION SELECT order_date::DATE FROM dated_lines
    UNION SELECT day FROM read_dates WHERE source_system = 'PAYROLL' AND field = 'hire_date'
    UNION SELECT unnest([from_date, to_date]) FROM loaded_periods
) WHERE day IS NOT NULL;

-- Each byte is tried as the start of one character of one to four bytes.
CREATE VIEW decoded_fields AS
SELECT source_system, source_id, data,
       CASE WHEN data IS NOT NULL THEN coalesce(array_to_string(list_transform(
           range(1, octet_length(data) + 1),
           lambda i: coalesce(try(decode(data[i:i])), try(decode(data[i:i + 1])),
                              try(decode(data[i:i + 2])), try(decode(data[i:i + 3])), '')
       ), ''), '') END AS decoded
FROM (
    SELECT 'RENTAL', id, picture FROM shop_staff UNION ALL SELECT 'ORDERS', id, photo FROM sellers
) fields (source_system, source_id, data);

CREATE VIEW logged_runs AS
SELECT run_id, s.job_name, s.event_time AS started_at, f.event_time AS finished_at, f.records_processed, f.error_text,
       trunc(date_diff('microsecond', s.event_time, f.event_time) / 1000000)::BIGINT AS seconds
FROM (SELECT DISTINCT run_id FROM run_log)
LEFT JOIN (
    FROM single_events WHERE event_type = 'start'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_time, event_id) = 1
) s USING (run_id)
LEFT JOIN (
    FROM single_events WHERE event_type = 'finish'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC, event_id DESC) = 1
) f USING (run_id);

CREATE VIEW rule_executions AS
SELECT * REPLACE (coalesce(records_failed, 0) AS records_failed) FROM single_events WHERE event_type = 'result';
