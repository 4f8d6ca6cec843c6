SELECT hvfhs_license_num, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, trip_miles,
    trip_time_seconds,
    round((trip_miles * 3600000)::BIGINT // trip_time_seconds * 0.001, 2) AS speed_mph,
    round(((trip_miles * 3600000)::HUGEINT * 1000000 // nullif(clock_micros, 0))::DECIMAL(30, 0) * 0.001, 2)
        AS clock_speed_mph
FROM (SELECT *, epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) AS clock_micros FROM facts)
WHERE trip_time_seconds > 0 AND trip_miles * 36 >= trip_time_seconds
