SELECT hvfhs_license_num, hour(pickup_datetime) AS hour, count(*) AS trips,
    sum(driver_pay) / sum(trip_miles) AS pay_per_mile, 3600 * sum(driver_pay) / sum(trip_time) AS pay_per_hour,
    sum(driver_pay) / sum(base_passenger_fare) AS pay_share,
    count_if(driver_pay > base_passenger_fare) AS trips_paid_above_fare
FROM trips
WHERE pickup_datetime IS NOT NULL AND hvfhs_license_num IS NOT NULL
    AND COLUMNS('trip_miles|trip_time|base_passenger_fare|driver_pay') > 0
    AND COLUMNS('trip_miles|trip_time|base_passenger_fare|driver_pay') <= 9999999
GROUP BY ALL
