SELECT row_number() OVER (ORDER BY id) AS address_key, 'RENTAL' AS source_system, id::TEXT AS source_address_id,
       address AS address_line1, address2 AS address_line2, city, district AS region, postal_code, country
FROM placed_addresses
