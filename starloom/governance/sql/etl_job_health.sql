SELECT job_name, year(started_at)::INT AS year, month(started_at)::INT AS month, count(*) AS runs,
       count(*) - count(finished_at) AS unfinished, count(error_text) AS crashed,
       median(seconds::DOUBLE) FILTER (error_text IS NULL) AS median_seconds,
       max(seconds) FILTER (error_text IS NULL) AS max_seconds
FROM logged_runs
WHERE started_at IS NOT NULL
GROUP BY 1, 2, 3
