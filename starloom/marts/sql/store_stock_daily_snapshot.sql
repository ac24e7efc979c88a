WITH days AS (SELECT day::DATE AS day FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY) d (day)),
loans AS (
    SELECT store_id, inventory_id, rental_date::DATE AS began, return_date::DATE AS ended, rental_duration
    FROM rental JOIN inventory USING (inventory_id) LEFT JOIN film USING (film_id)
    WHERE rental_date IS NOT NULL AND (return_date IS NULL OR return_date::DATE >= rental_date::DATE)
),
moves AS (
    SELECT store_id, day, count(*) FILTER (began = day) AS rented, count(*) FILTER (ended = day) AS returned,
           count(DISTINCT inventory_id) FILTER (ended IS DISTINCT FROM day) AS copies_out,
           count(DISTINCT inventory_id) FILTER (ended IS DISTINCT FROM day AND day - began > rental_duration) AS late
    FROM loans JOIN days ON day BETWEEN began AND coalesce(ended, DATE '9999-01-01')
    GROUP BY store_id, day
)
SELECT s.id AS store_id, strftime(d.day, '%Y%m%d')::INT AS date_key,
       (SELECT count(*) FROM inventory i WHERE i.store_id = s.id) AS copies_owned, coalesce(rented, 0) AS rented,
       coalesce(returned, 0) AS returned, coalesce(copies_out, 0) AS copies_out, coalesce(late, 0) AS copies_overdue
FROM stores s CROSS JOIN days d LEFT JOIN moves m ON m.store_id = s.id AND m.day = d.day
