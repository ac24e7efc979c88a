SELECT 'order_header' AS table_name, 'copied' AS status, count(*) AS documents, 0::DOUBLE AS price_sum,
       0::BIGINT AS decoded_chars, count(DISTINCT order_date::DATE) AS distinct_order_dates
FROM order_header
UNION ALL SELECT 'order_detail', 'copied', count(*), coalesce(sum(unit_price), 0)::DOUBLE, 0, 0 FROM order_detail
UNION ALL SELECT 'product_category', 'copied', count(*), 0, 0, 0 FROM product_categories
UNION ALL
SELECT collection, 'copied', count(*), 0, coalesce(sum(length(decoded)), 0)::BIGINT, 0
FROM order_master m
LEFT JOIN decoded_fields d ON m.collection = 'employee' AND d.source_system = 'ORDERS' AND d.source_id = m.id
WHERE lower(collection) <> 'sysdiagrams'
GROUP BY collection
