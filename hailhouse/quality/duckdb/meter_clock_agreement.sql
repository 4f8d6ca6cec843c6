SELECT hvfhs_license_num, pickup_datetime::DATE AS pickup_date, count(*) AS trips,
    count(*) FILTER (excess > 60) AS meter_longer, count(*) FILTER (excess < -60) AS meter_shorter,
    avg((abs(excess) > 60)::INT) AS mismatch_share
FROM (SELECT *, trip_time - (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 AS excess FROM trips)
WHERE excess IS NOT NULL
GROUP BY ALL
