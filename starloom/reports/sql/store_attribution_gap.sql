WITH attributed AS (
    SELECT p.amount, i.store_id AS copy_store, e.store_id AS till_store
    FROM single_payments p
    LEFT JOIN rental r ON r.rental_id = p.rental_id
    LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
    LEFT JOIN shop_staff e ON e.id = p.staff_id
),
totals AS (
    SELECT s.id,
           (SELECT coalesce(sum(amount), 0) FROM attributed WHERE copy_store = s.id) AS by_copy,
           (SELECT coalesce(sum(amount), 0) FROM attributed WHERE till_store = s.id) AS by_till,
           (SELECT coalesce(sum(amount), 0) FROM attributed WHERE copy_store = s.id AND till_store = s.id) AS by_both
    FROM stores s
)
SELECT id AS store_id, by_copy::DECIMAL(18, 2) AS via_inventory, by_till::DECIMAL(18, 2) AS via_staff,
       by_both::DECIMAL(18, 2) AS via_both, (by_till - by_copy)::DECIMAL(18, 2) AS gap
FROM totals
