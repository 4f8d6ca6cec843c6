WITH newest AS (SELECT dataset, max(delivery_id) AS newest_id FROM trip_deliveries GROUP BY dataset)
SELECT strftime(pickup_datetime, '%Y%m%d')::INT AS date_id, count(*) AS trips, count(*) AS distinct_trip_ids
FROM all_clean LEFT JOIN newest USING (dataset)
WHERE (source_table = 'trip_records' OR delivery_id = newest_id) AND hvfhs_license_num IS NOT NULL
    AND pulocationid IN (SELECT location_id FROM zones) AND dolocationid IN (SELECT location_id FROM zones)
GROUP BY ALL
