-- The ten most travelled pairs of places. Zones that share name and borough count as one place.
WITH routes AS (
    SELECT pu_location_id, do_location_id, count(*) AS trips, sum(millimiles) AS millimiles
    FROM {trips}
    GROUP BY pu_location_id, do_location_id
)
SELECT origin.zone_name AS pickup_zone, origin.borough AS pickup_borough,
       destination.zone_name AS dropoff_zone, destination.borough AS dropoff_borough,
       sum(trips) AS trip_count,
       CAST(sum(millimiles) * 0.001 / sum(trips) AS DECIMAL(10, 2)) AS avg_miles
FROM routes
JOIN {dim_zone} AS origin ON origin.location_id = pu_location_id
JOIN {dim_zone} AS destination ON destination.location_id = do_location_id
GROUP BY ALL
ORDER BY trip_count DESC, pickup_zone, pickup_borough, dropoff_zone, dropoff_borough
LIMIT 10
