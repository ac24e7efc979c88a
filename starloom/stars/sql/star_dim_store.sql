SELECT row_number() OVER (ORDER BY s.id) AS store_key, s.id AS store_id, a.address, a.city, a.country
FROM stores s
LEFT JOIN placed_addresses a ON a.id = s.address_id
