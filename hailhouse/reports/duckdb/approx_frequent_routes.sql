SELECT pulocationid AS pu_location_id, dolocationid AS do_location_id, count(*) AS estimated_trips,
    sum(count(*)) OVER () AS total_trips
FROM trip_records
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY estimated_trips * 1000 >= total_trips
