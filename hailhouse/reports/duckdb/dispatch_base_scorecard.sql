SELECT dispatching_base_num, count(*) AS trips,
    count(*) FILTER (originating_base_num <> dispatching_base_num) AS taken_over,
    count(DISTINCT originating_base_num) FILTER (originating_base_num <> dispatching_base_num) AS origin_bases,
    count(*) FILTER (timed) AS timed_trips,
    avg(epoch(on_scene_datetime - request_datetime)) FILTER (timed) AS avg_approach_seconds,
    avg(epoch(pickup_datetime - on_scene_datetime)) FILTER (timed) AS avg_boarding_seconds
FROM (
    SELECT *, on_scene_datetime BETWEEN request_datetime AND pickup_datetime
        AND pickup_datetime <= request_datetime + INTERVAL 2 HOUR AS timed
    FROM trip_records
)
WHERE dispatching_base_num IS NOT NULL
GROUP BY ALL
