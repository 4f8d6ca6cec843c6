WITH routes AS (
    SELECT pulocationid AS pu_location_id, dolocationid AS do_location_id, count(*) AS trips,
        avg(trip_miles) AS avg_miles, quantile_cont(trip_time, 0.5) AS median_seconds,
        quantile_cont(trip_time, 0.9) AS p90_seconds
    FROM trips
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
        AND trip_miles > 0 AND trip_time > 0 AND greatest(trip_miles, trip_time) <= 9999999
    GROUP BY ALL
)
SELECT routes.*, coalesce(back.trips, 0) AS return_trips
FROM routes
LEFT JOIN routes AS back ON back.pu_location_id = routes.do_location_id AND back.do_location_id = routes.pu_location_id
