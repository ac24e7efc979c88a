WITH RECURSIVE records AS (
    SELECT row_number() OVER (ORDER BY source_system DESC, id) AS place, source_system, id,
           CASE WHEN email LIKE '_%@%.%' THEN lower(rtrim(email, ' ')) END AS email,
           regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM (
        SELECT 'RENTAL' AS source_system, c.id, c.email, a.phone
        FROM shop_customers c LEFT JOIN addresses a ON a.id = c.address_id
        UNION ALL SELECT 'ORDERS', id, NULL, phone FROM companies
    )
),
first_holders AS (
    SELECT place, min(place) OVER (PARTITION BY email) AS other FROM records WHERE email IS NOT NULL
    UNION SELECT place, min(place) OVER (PARTITION BY digits) FROM records WHERE length(digits) >= 7
),
links AS (SELECT place, other FROM first_holders UNION SELECT other, place FROM first_holders),
reached (origin, place) AS (
    SELECT place, place FROM records WHERE place NOT IN (SELECT place FROM links WHERE other < place)
    UNION SELECT r.origin, l.other FROM reached r JOIN links l ON l.place = r.place AND l.other > r.origin
)
SELECT r.source_system, r.id AS customer_id, m.source_system AS master_source, m.id AS master_id,
       count(*) OVER (PARTITION BY g.master) AS group_size
FROM (SELECT place, min(origin) AS master FROM reached GROUP BY place) g
JOIN records r ON r.place = g.place
JOIN records m ON m.place = g.master
