SELECT full_date, day_name, is_weekend, count(*) AS total_trips FROM facts GROUP BY ALL ORDER BY 4 DESC, 1 LIMIT 5
