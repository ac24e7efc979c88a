SELECT rule_name, 'ORDERS' AS source_system, id AS source_id,
       CASE WHEN missing_id IS NULL THEN 'null_reference' ELSE 'unknown_reference' END AS cause, missing_id
FROM (
    SELECT 'Product_Supplier_Exists' AS rule_name, p.id, p.supplier_id AS missing_id
    FROM products p ANTI JOIN suppliers s ON s.id = p.supplier_id
    UNION ALL
    SELECT 'Product_Category_Exists', p.id, p.category_id
    FROM products p ANTI JOIN product_categories c ON c.id = p.category_id
)
UNION ALL
SELECT unnest(['Product_Supplier_Exists', 'Product_Category_Exists']), 'RENTAL', film_id, 'not_in_source', NULL
FROM film
