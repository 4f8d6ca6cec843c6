SELECT airport_id, direction, hour(pickup_datetime) AS hour, count(*) AS trips,
    avg(trip_miles) FILTER (trip_miles BETWEEN 0 AND 9999999) AS avg_miles,
    avg(base_passenger_fare) FILTER (base_passenger_fare BETWEEN 0 AND 9999999) AS avg_fare,
    count_if(coalesce(airport_fee, 0) <= 0) AS trips_without_fee
FROM (SELECT *, unnest([pulocationid, dolocationid]) AS airport_id, unnest(['from', 'to']) AS direction FROM trips)
WHERE airport_id IN (1, 132, 138) AND pickup_datetime IS NOT NULL
GROUP BY ALL
