SELECT full_date, count(*) AS total_trips,
    sum(base_passenger_fare) AS total_base_fare, sum(tips) AS total_tips, sum(total_fare) AS total_revenue
FROM facts
GROUP BY full_date
