SELECT strftime(pickup_datetime, '%Y%m%d')::INT AS date_id,
    count(*) - count(delivery_id) AS trips_before, count(delivery_id) AS trips_added,
    count(*) AS trips_after, count(*) AS distinct_trip_ids
FROM all_clean AS trip
WHERE hvfhs_license_num IS NOT NULL
    AND pulocationid IN (SELECT location_id FROM zones) AND dolocationid IN (SELECT location_id FROM zones)
    AND (source_table = 'trip_records'
        OR delivery_id = (SELECT max(delivery_id) FROM trip_deliveries WHERE dataset = trip.dataset))
GROUP BY ALL
