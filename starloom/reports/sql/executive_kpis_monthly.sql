WITH monthly AS (
    SELECT year, month, coalesce(sum(net), 0)::DECIMAL(18, 2) AS revenue, count(DISTINCT order_id) AS order_count
    FROM dated_lines
    GROUP BY year, month
)
SELECT m.*,
       (sign(m.revenue) * (((abs(m.revenue)::DECIMAL(24, 2) * 200)::BIGINT + m.order_count) // (2 * m.order_count))
        * 0.01)::DECIMAL(18, 2) AS avg_order_value,
       (SELECT sum(revenue) FROM monthly e WHERE e.year = m.year AND e.month <= m.month)::DECIMAL(18, 2) AS revenue_ytd,
       p.revenue AS prior_year_revenue,
       m.revenue::DOUBLE / nullif(p.revenue, 0)::DOUBLE - 1 AS yoy_growth
FROM monthly m
LEFT JOIN monthly p ON p.year = m.year - 1 AND p.month = m.month
