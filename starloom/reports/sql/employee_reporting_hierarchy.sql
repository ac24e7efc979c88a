WITH RECURSIVE links AS (SELECT e.id, m.id AS manager_id FROM sellers e LEFT JOIN sellers m ON m.id = e.reports_to),
chains (id, path) AS (
    SELECT id, [id] FROM links WHERE manager_id IS NULL
    UNION ALL SELECT l.id, list_append(c.path, l.id) FROM chains c JOIN links l ON l.manager_id = c.id
),
teams AS (SELECT id, count(*) - 1 AS team_size FROM (SELECT unnest(path) AS id FROM chains) GROUP BY id)
SELECT id AS employee_id, manager_id, CASE WHEN path IS NULL THEN 'cycle' ELSE 'ok' END AS status, path[1] AS top_id,
       (len(path) - 1)::INT AS depth, team_size
FROM links
LEFT JOIN chains USING (id)
LEFT JOIN teams USING (id)
