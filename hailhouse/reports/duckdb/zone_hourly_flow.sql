WITH moves AS (
    SELECT unnest([pulocationid, dolocationid]) AS location_id,
        date_trunc('hour', unnest([pickup_datetime, dropoff_datetime])) AS hour_start, unnest([-1, 1]) AS cars
    FROM listed_trips
    WHERE dropoff_datetime >= pickup_datetime
), every_hour AS (
    SELECT unnest((SELECT list(location_id) FROM zones)) AS location_id, hour_start
    FROM (
        SELECT unnest(range(d, d + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS hour_start
        FROM (SELECT DISTINCT hour_start::DATE::TIMESTAMP AS d FROM moves)
    )
)
SELECT location_id, hour_start, count(*) FILTER (cars = -1) AS pickups, count(*) FILTER (cars = 1) AS dropoffs,
    dropoffs - pickups AS net_inflow,
    sum(net_inflow) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start) AS running_net
FROM every_hour LEFT JOIN moves USING (location_id, hour_start)
GROUP BY location_id, hour_start
