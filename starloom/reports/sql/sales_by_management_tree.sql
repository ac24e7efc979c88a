WITH RECURSIVE teams (leader, member) AS (
    SELECT id, id FROM sellers
    UNION SELECT t.leader, e.id FROM teams t JOIN sellers e ON e.reports_to = t.member
)
SELECT t.leader AS employee_id, l.year,
       coalesce(sum(l.net) FILTER (t.member = t.leader), 0)::DECIMAL(18, 2) AS own_revenue,
       coalesce(sum(l.net), 0)::DECIMAL(18, 2) AS team_revenue
FROM teams t
JOIN dated_lines l ON l.employee_id = t.member
GROUP BY t.leader, l.year
