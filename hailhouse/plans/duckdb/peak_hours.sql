SELECT hour, time_label, period_of_day, is_peak_hour,
    count_if(NOT is_weekend) AS weekday_trips, count_if(is_weekend) AS weekend_trips, count(*) AS total_trips
FROM facts
GROUP BY ALL
