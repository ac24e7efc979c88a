SELECT store_id, sum(amount)::DECIMAL(18, 2) AS total_sales
FROM single_payments JOIN rental USING (rental_id) JOIN inventory USING (inventory_id)
WHERE store_id IN (SELECT id FROM stores)
GROUP BY store_id
ORDER BY total_sales DESC
