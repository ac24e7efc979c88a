WITH totals AS (
    SELECT run_id, sum(records_failed) FILTER (records_failed > 0) AS rejected,
           sum(records_failed) FILTER (records_failed > 0 AND lower(r.severity) = 'critical') AS critical,
           count(*) FILTER (records_failed < 0) AS errors
    FROM rule_executions e
    LEFT JOIN registered_rules r ON r.id = e.rule_id
    GROUP BY run_id
)
SELECT run_id, job_name, started_at,
       CASE WHEN finished_at IS NULL THEN 'Running'
            WHEN error_text IS NOT NULL OR critical > 0 THEN 'Failed'
            ELSE 'Success' END AS status,
       seconds AS duration_seconds, records_processed, coalesce(rejected, 0)::BIGINT AS records_rejected,
       coalesce(critical, 0)::BIGINT AS critical_failures, coalesce(errors, 0) AS rule_errors
FROM logged_runs
LEFT JOIN totals USING (run_id)
