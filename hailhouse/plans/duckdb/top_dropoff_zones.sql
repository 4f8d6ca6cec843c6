SELECT location_id, zone_name AS dropoff_zone, borough AS dropoff_borough, n AS total_trips,
    round((miles * 1000)::BIGINT // n * 0.001, 2) AS avg_trip_miles,
    round((fares * 1000)::BIGINT // n * 0.001, 2) AS avg_fare,
    rank() OVER (ORDER BY n DESC) AS dropoff_rank
FROM (
    SELECT do_location_id AS location_id, count(*) AS n, sum(trip_miles) AS miles, sum(base_passenger_fare) AS fares
    FROM facts
    GROUP BY ALL
) JOIN zones USING (location_id)
QUALIFY row_number() OVER (ORDER BY n DESC, location_id) <= 10
