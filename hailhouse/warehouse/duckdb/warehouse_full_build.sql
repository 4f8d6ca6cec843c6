SELECT 'staging' AS layer, 'trip_raw' AS table_name, count(*) AS row_count
FROM all_staged WHERE source_table = 'trip_records'
UNION ALL SELECT 'modeled', 'trip_clean', count(*) FROM clean
UNION ALL SELECT 'analytics', 'dim_date', count(DISTINCT pickup_datetime::DATE) FROM clean
UNION ALL SELECT 'analytics', 'dim_time', count(*) FROM hours
UNION ALL SELECT 'analytics', 'dim_zone', count(*) FROM zones
UNION ALL SELECT 'analytics', 'dim_provider', count(DISTINCT hvfhs_license_num) FROM clean
UNION ALL SELECT 'analytics', 'fact_trip', count(*) FROM facts
