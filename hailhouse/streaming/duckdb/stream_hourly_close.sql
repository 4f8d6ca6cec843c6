SELECT hour_start,
    count(*) FILTER (delivered_at < hour_start + INTERVAL 49 HOUR) AS on_time_trips,
    count(*) FILTER (delivered_at >= hour_start + INTERVAL 49 HOUR) AS late_trips,
    max(delivered_at) AS last_delivered_at
FROM (SELECT date_trunc('hour', pickup_datetime) AS hour_start, delivered_at FROM trip_deliveries)
WHERE hour_start IS NOT NULL
GROUP BY hour_start
