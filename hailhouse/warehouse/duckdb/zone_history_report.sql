SELECT pickup_date, location_id,
    if(is_new, later.zone_name, earlier.zone_name) AS zone_name,
    if(is_new, later.borough, earlier.borough) AS borough,
    CASE WHEN is_new AND later.zone_name IS NOT NULL AND same.zone_name IS NULL THEN DATE '2026-01-20' END
        AS valid_from,
    CASE WHEN NOT is_new AND earlier.zone_name IS NOT NULL AND same.zone_name IS NULL THEN DATE '2026-01-20' END
        AS valid_to,
    pickups AS trips
FROM (
    SELECT pickup_datetime::DATE AS pickup_date, pickup_datetime >= '2026-01-20' AS is_new,
        pulocationid AS location_id, count(*) AS pickups
    FROM trip_records
    WHERE pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN zones AS earlier USING (location_id)
LEFT JOIN file_zones AS later USING (location_id)
LEFT JOIN (FROM zones INTERSECT FROM file_zones) AS same USING (location_id)
