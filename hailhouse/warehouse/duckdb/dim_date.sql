SELECT strftime(d, '%Y%m%d')::INT AS date_id, d AS full_date, year(d) AS year, month(d) AS month,
    rpad(monthname(d), 9, ' ') AS month_name, day(d) AS day, dayofweek(d) AS day_of_week,
    rpad(dayname(d), 9, ' ') AS day_name, isodow(d) > 5 AS is_weekend, week(d) AS week_of_year
FROM (SELECT DISTINCT pickup_datetime::DATE AS d FROM clean)
