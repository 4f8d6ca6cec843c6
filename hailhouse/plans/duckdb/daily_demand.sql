WITH days AS (SELECT full_date, day_name, is_weekend, count(*) AS total_trips FROM facts GROUP BY ALL)
SELECT *, 1 + (SELECT count(*) FROM days AS other WHERE other.total_trips > days.total_trips) AS demand_rank FROM days
