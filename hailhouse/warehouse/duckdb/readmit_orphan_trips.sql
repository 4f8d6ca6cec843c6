WITH merged AS (SELECT location_id FROM zones UNION SELECT location_id FROM file_zones)
SELECT pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, trip_miles, total_fare
FROM clean
WHERE hvfhs_license_num IS NOT NULL AND pu_location_id IN (FROM merged) AND do_location_id IN (FROM merged)
    AND NOT (pu_location_id IN (SELECT location_id FROM zones) AND do_location_id IN (SELECT location_id FROM zones))
