SELECT delivery_id, column_name, checked_rows, checked_rows - filled AS violations, violations = 0 AS passed
FROM (
    UNPIVOT (
        SELECT delivery_id, count(*) AS checked_rows, count(COLUMNS([
            'hvfhs_license_num', 'dispatching_base_num', 'request_datetime', 'pickup_datetime', 'dropoff_datetime',
            'pulocationid', 'dolocationid', 'trip_miles', 'trip_time', 'base_passenger_fare', 'driver_pay'
        ]))
        FROM all_rows
        WHERE source_table = 'trip_deliveries'
        GROUP BY delivery_id
    ) ON COLUMNS(* EXCLUDE (delivery_id, checked_rows)) INTO NAME column_name VALUE filled
)
