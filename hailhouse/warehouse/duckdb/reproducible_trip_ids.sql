SELECT row_number() OVER (
        ORDER BY pickup_datetime, dropoff_datetime, pulocationid, dolocationid, hvfhs_license_num, dispatching_base_num
    ) AS trip_id,
    hvfhs_license_num, dispatching_base_num, pickup_datetime, dropoff_datetime, pulocationid, dolocationid
FROM trips
WHERE pickup_datetime IS NOT NULL
