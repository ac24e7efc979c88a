SELECT r.id AS rule_id, r.name AS rule_name, count(event_id) AS executions,
       count(*) FILTER (records_failed > 0) AS failed_executions, count(*) FILTER (records_failed < 0) AS errors,
       coalesce(sum(records_failed) FILTER (records_failed > 0), 0)::BIGINT AS total_failed,
       1 - sum(records_failed) FILTER (records_checked > 0 AND records_failed >= 0)
           / sum(records_checked) FILTER (records_checked > 0 AND records_failed >= 0) AS pass_rate,
       first(records_failed ORDER BY event_time DESC, event_id DESC) AS last_failed
FROM registered_rules r
LEFT JOIN rule_executions e ON e.rule_id = r.id
GROUP BY r.id, r.name
