SELECT hvfhs_license_num, dispatching_base_num, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
    count(*) AS copies, count(DISTINCT trips) AS versions
FROM trips
GROUP BY ALL
HAVING copies > 1
