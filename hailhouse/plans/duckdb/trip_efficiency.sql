SELECT hour, time_label, period_of_day, is_peak_hour, count(*) AS total_trips,
    round(printf('%.15g', favg(trip_miles * 3600 / trip_time_seconds))::DECIMAL(35, 20), 2) AS avg_speed_mph,
    count_if(trip_miles * 36 >= trip_time_seconds) AS unrealistic_speed_count,
    round((sum(trip_miles) * 10000)::BIGINT // count(*) * 0.0001, 3) AS avg_trip_miles,
    round((sum(trip_duration_minutes) * 1000)::BIGINT // count(*) * 0.001, 2) AS avg_duration_minutes
FROM facts
WHERE least(trip_miles, trip_time_seconds) > 0
GROUP BY ALL
