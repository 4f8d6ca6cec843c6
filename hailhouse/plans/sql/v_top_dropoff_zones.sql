-- The ten zones with the most dropoffs. The lower id wins a tie.
-- Every zone with more trips than one of the ten is among them, so only those ten are ranked.
WITH zones AS (
    SELECT do_location_id AS location_id,
           count(*) AS total_trips,
           CAST(sum(millimiles) * 0.001 / count(*) AS DECIMAL(10, 2)) AS avg_trip_miles,
           CAST(sum(base_passenger_fare_cents) * 0.01 / count(*) AS DECIMAL(10, 2)) AS avg_fare
    FROM {trips}
    GROUP BY do_location_id
), busiest AS (
    SELECT location_id, zone_name AS dropoff_zone, borough AS dropoff_borough, total_trips, avg_trip_miles, avg_fare
    FROM zones JOIN {dim_zone} USING (location_id)
    ORDER BY total_trips DESC, location_id
    LIMIT 10
)
SELECT *, CAST(rank() OVER (ORDER BY total_trips DESC) AS BIGINT) AS dropoff_rank
FROM busiest
ORDER BY total_trips DESC, location_id
