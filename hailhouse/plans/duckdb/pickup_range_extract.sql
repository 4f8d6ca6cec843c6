SELECT pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, trip_miles, total_fare
FROM facts
WHERE pickup_datetime >= TIMESTAMP '2026-01-16 17:00:00' AND pickup_datetime < TIMESTAMP '2026-01-19 06:00:00'
