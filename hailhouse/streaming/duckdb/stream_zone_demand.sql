SELECT time_bucket(INTERVAL 15 MINUTE, pickup_datetime) AS window_start, pulocationid AS location_id,
    count(*) AS trips, count(*) FILTER (shared_request_flag = 'Y') AS shared_requests
FROM trips
WHERE pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
GROUP BY ALL
