SELECT stage, reason, (SELECT count(*) FROM judged_trips WHERE coalesce(broken[1], 'accepted') = reason) AS row_count
FROM (
    SELECT 'ingest' AS stage, unnest(['missing_pickup', 'missing_dropoff', 'bad_miles', 'bad_time']) AS reason
    UNION ALL
    SELECT 'clean', unnest([
        'missing_location', 'missing_fare', 'missing_driver_pay', 'dropoff_before_pickup', 'long_wait', 'out_of_range'
    ])
    UNION ALL
    SELECT 'fact', unnest(['missing_license', 'unknown_zone', 'accepted'])
)
