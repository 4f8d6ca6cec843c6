WITH restored AS (
    SELECT * REPLACE (dropoff_datetime - to_seconds(trip_time) AS pickup_datetime), 'pickup_datetime' AS restored_column
    FROM judged_trips WHERE broken = ['missing_pickup']
    UNION ALL
    SELECT * REPLACE (pickup_datetime + to_seconds(trip_time) AS dropoff_datetime), 'dropoff_datetime'
    FROM judged_trips WHERE broken = ['missing_dropoff']
    UNION ALL
    SELECT * REPLACE ((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) // 1000000 AS trip_time), 'trip_time'
    FROM judged_trips WHERE broken = ['bad_time'] AND trip_time IS NULL
)
SELECT * EXCLUDE (broken)
FROM restored
WHERE trip_time <= 9999999 AND coalesce(pickup_datetime <= request_datetime + INTERVAL 2 HOUR, true)
