SELECT pickup_zone, pickup_borough, dropoff_zone, dropoff_borough, count(*) AS trip_count,
    round((sum(trip_miles) * 1000)::BIGINT // count(*) * 0.001, 2) AS avg_miles
FROM facts
NATURAL JOIN zones AS origin (pu_location_id, pickup_zone, pickup_borough)
NATURAL JOIN zones AS destination (do_location_id, dropoff_zone, dropoff_borough)
GROUP BY ALL
ORDER BY 5 DESC, 1, 2, 3, 4
LIMIT 10
