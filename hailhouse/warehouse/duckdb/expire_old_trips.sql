SELECT if(pickup_datetime < '2026-01-01', 'cold', 'live') AS tier, pickup_datetime::DATE AS full_date,
    count(*) AS total_trips, count(*) AS distinct_trip_ids,
    sum(CASE WHEN abs(total) < 1e-4 THEN 0 ELSE round(TRY_CAST(printf('%.15g', total) AS DECIMAL(30, 20)), 2) END)
        AS total_revenue
FROM (SELECT *, list_reduce(charges, lambda a, b: a + b) AS total FROM all_clean)
WHERE source_table != 'trip_deliveries' AND hvfhs_license_num IS NOT NULL
    AND pulocationid IN (SELECT location_id FROM zones) AND dolocationid IN (SELECT location_id FROM zones)
GROUP BY ALL
