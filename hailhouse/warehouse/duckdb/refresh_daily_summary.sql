SELECT pickup_datetime::DATE AS full_date, count(*) AS total_trips, sum(cents[1]) AS total_base_fare,
    sum(cents[2]) AS total_tips, sum(cents[3]) AS total_driver_pay, sum(cents[4]) AS total_revenue
FROM (
    SELECT *, list_transform(
        [base_passenger_fare, coalesce(tips, 0), driver_pay, list_reduce(charges, lambda a, b: a + b)],
        lambda x: CASE WHEN abs(x) < 1e-4 THEN 0 ELSE round(TRY_CAST(printf('%.15g', x) AS DECIMAL(30, 20)), 2) END
    ) AS cents
    FROM all_clean
) AS trip
WHERE hvfhs_license_num IS NOT NULL
    AND pulocationid IN (SELECT location_id FROM zones) AND dolocationid IN (SELECT location_id FROM zones)
    AND (source_table = 'trip_records'
        OR delivery_id = (SELECT max(delivery_id) FROM trip_deliveries WHERE dataset = trip.dataset))
GROUP BY ALL
