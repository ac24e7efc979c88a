SELECT min(c.first_name) AS first_name, min(c.last_name) AS last_name, min(c.category_name) AS category_name,
       count(*) AS film_count
FROM castings c
GROUP BY lower(rtrim(c.first_name, ' ')), lower(rtrim(c.last_name, ' ')), lower(rtrim(c.category_name, ' '))
ORDER BY lower(rtrim(c.first_name, ' ')) NULLS FIRST, lower(rtrim(c.last_name, ' ')) NULLS FIRST, film_count DESC
