SELECT window_start, borough, count(*) AS trips, avg(wait) AS avg_wait_seconds, max(wait) AS max_wait_seconds
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
        borough, wait
    FROM waits JOIN zones ON location_id = pulocationid
)
GROUP BY ALL
