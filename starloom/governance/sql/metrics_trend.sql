WITH monthly AS (
    SELECT year(event_time)::INT AS year, month(event_time)::INT AS month,
           lower(rtrim(r.rule_category, ' ')) AS rule_category, lower(rtrim(r.severity, ' ')) AS severity,
           count(*) AS executions, count(DISTINCT run_id) FILTER (records_failed > 0) AS runs_affected,
           count(*) FILTER (records_failed < 0) AS errors,
           coalesce(sum(records_failed) FILTER (records_failed > 0), 0)::BIGINT AS total_failed
    FROM rule_executions e
    LEFT JOIN registered_rules r ON r.id = e.rule_id
    GROUP BY 1, 2, 3, 4
)
SELECT m.*, m.total_failed - p.total_failed AS failed_change
FROM monthly m
LEFT JOIN monthly p
       ON p.year * 12 + p.month + 1 = m.year * 12 + m.month
      AND p.rule_category IS NOT DISTINCT FROM m.rule_category AND p.severity IS NOT DISTINCT FROM m.severity
