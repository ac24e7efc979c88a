SELECT year, category_id,
       (row_number() OVER (PARTITION BY year, category_id ORDER BY revenue DESC, product_id))::INT AS position,
       product_id, product_name, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY year, category_id), 0)::DOUBLE AS category_share
FROM (
    SELECT year, category_id, product_id, product_name, coalesce(sum(net), 0)::DECIMAL(18, 2) AS revenue
    FROM product_lines
    WHERE category_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 5
