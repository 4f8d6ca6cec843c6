SELECT fact_column, missing_id, count(*) AS trips, min(pickup) AS first_pickup, max(pickup) AS last_pickup
FROM (
    SELECT 'pu_location_id', pu_location_id, pickup_datetime FROM clean ANTI JOIN zones ON location_id = pu_location_id
    UNION ALL
    SELECT 'do_location_id', do_location_id, pickup_datetime FROM clean ANTI JOIN zones ON location_id = do_location_id
    UNION ALL
    SELECT 'provider_id', NULL, pickup_datetime FROM clean WHERE hvfhs_license_num IS NULL
) AS unresolved (fact_column, missing_id, pickup)
GROUP BY ALL
