SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, year(d)::INT AS year, quarter(d)::INT AS quarter,
       month(d)::INT AS month, day(d)::INT AS day, dayname(d) AS day_name, monthname(d) AS month_name,
       strftime(d, '%U')::INT AS week_of_year, (isodow(d) >= 6)::INT AS is_weekend
FROM used_days days (d)
