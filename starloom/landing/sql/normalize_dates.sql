SELECT source_system, source_id, field, day, strftime(day, '%Y%m%d')::INT AS date_key,
       CASE WHEN day IS NOT NULL THEN 'ok' WHEN text IS NULL THEN 'missing' ELSE 'unreadable' END AS status
FROM read_dates
