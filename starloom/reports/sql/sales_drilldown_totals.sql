SELECT (3 - bit_count(grouping(year, category_id, supplier_country)))::INT AS level, year, category_id,
       supplier_country, coalesce(sum(net), 0)::DECIMAL(18, 2) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units,
       count(DISTINCT order_id) AS order_count
FROM (
    SELECT l.*, lower(rtrim(s.country, ' ')) AS supplier_country
    FROM product_lines l LEFT JOIN suppliers s ON s.id = l.supplier_id
)
GROUP BY ROLLUP (year, category_id, supplier_country)
HAVING count(*) > 0
