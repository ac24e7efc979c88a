SELECT s.id AS store_id, a.address, a.district, a.city, a.country
FROM stores s
JOIN placed_addresses a ON a.id = s.address_id AND a.has_country
