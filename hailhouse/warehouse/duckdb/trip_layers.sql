WITH all_rows AS NOT MATERIALIZED (
    SELECT * REPLACE (
        nullif(trip_miles, 'NaN'::DOUBLE) AS trip_miles,
        nullif(base_passenger_fare, 'NaN'::DOUBLE) AS base_passenger_fare,
        nullif(tolls, 'NaN'::DOUBLE) AS tolls,
        nullif(bcf, 'NaN'::DOUBLE) AS bcf,
        nullif(sales_tax, 'NaN'::DOUBLE) AS sales_tax,
        nullif(congestion_surcharge, 'NaN'::DOUBLE) AS congestion_surcharge,
        nullif(airport_fee, 'NaN'::DOUBLE) AS airport_fee,
        nullif(tips, 'NaN'::DOUBLE) AS tips,
        nullif(driver_pay, 'NaN'::DOUBLE) AS driver_pay,
        nullif(cbd_congestion_fee, 'NaN'::DOUBLE) AS cbd_congestion_fee
    )
    FROM (
        SELECT 'trip_records' AS source_table, * FROM trip_records
        UNION ALL BY NAME SELECT 'trip_archive' AS source_table, * FROM trip_archive
        UNION ALL BY NAME SELECT 'trip_deliveries' AS source_table, * FROM trip_deliveries
    )
), all_staged AS NOT MATERIALIZED (
    SELECT * FROM all_rows
    WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND trip_miles >= 0 AND trip_time >= 0
), all_clean AS NOT MATERIALIZED (
    SELECT *,
        epoch_us(pickup_datetime) - epoch_us(request_datetime) AS wait_micros,
        [base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge, airport_fee, tips, cbd_congestion_fee]
            .list_transform(lambda amount: coalesce(amount, 0)) AS charges
    FROM all_staged
    WHERE list_count([pulocationid, dolocationid, base_passenger_fare, driver_pay]) = 4
        AND list_max(list_transform(charges || [driver_pay, trip_miles, trip_time], lambda x: abs(x))) <= 9999999
        AND dropoff_datetime >= pickup_datetime
        AND coalesce(wait_micros, 0) <= 7200000000
), trips AS NOT MATERIALIZED (
    SELECT * EXCLUDE (source_table, delivery_id, dataset, delivered_at) FROM all_rows
    WHERE source_table = 'trip_records'
), waits AS NOT MATERIALIZED (
    SELECT *, (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6 AS wait FROM trips
    WHERE wait BETWEEN 0 AND 7200
), clean AS NOT MATERIALIZED (
    SELECT hvfhs_license_num, dispatching_base_num, originating_base_num, COLUMNS('_datetime$'),
        pulocationid AS pu_location_id, dolocationid AS do_location_id,
        round(exact[11], 3) AS trip_miles,
        trip_time AS trip_time_seconds,
        round(trip_time * 1000 // 60 * 0.001, 2) AS trip_duration_minutes,
        round(wait_micros // 60000 * 0.001, 2) AS wait_time_minutes,
        cents[1] AS base_passenger_fare, cents[2] AS tolls, cents[3] AS bcf, cents[4] AS sales_tax,
        cents[5] AS congestion_surcharge, cents[6] AS airport_fee, cents[7] AS tips, cents[9] AS driver_pay,
        cents[8] AS cbd_congestion_fee, cents[10] AS total_fare,
        COLUMNS('_flag$') = 'Y'
    FROM (
        SELECT *,
            list_transform(
                charges || [driver_pay, list_reduce(charges, lambda a, b: a + b), trip_miles],
                lambda x: CASE WHEN abs(x) < 1e-4 THEN 0 ELSE TRY_CAST(printf('%.15g', x) AS DECIMAL(30, 20)) END
            ) AS exact,
            list_transform(exact, lambda x: round(x, 2)) AS cents
        FROM all_clean
        WHERE source_table = 'trip_records'
    )
), zones AS NOT MATERIALIZED (
    SELECT locationid AS location_id,
        CASE WHEN coalesce(zone_name, '') IN ('', 'N/A', 'NA', 'NULL') THEN 'Unknown' ELSE zone_name END AS zone_name,
        CASE WHEN coalesce(borough, '') IN ('', 'N/A', 'NA', 'NULL') THEN 'Unknown' ELSE borough END AS borough
    FROM zone_lookup
), zone_file_records AS NOT MATERIALIZED (
    SELECT line_no,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
        regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
            .list_transform(lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
            .list_transform(lambda f: CASE WHEN f IN ('', 'N/A', 'NA', 'NULL') THEN 'Unknown' ELSE f END) AS fields
    FROM zone_file_lines
), file_zones AS NOT MATERIALIZED (
    SELECT TRY_CAST(fields[list_position(header, 'LocationID')] AS BIGINT) AS location_id,
        fields[list_position(header, 'Zone')] AS zone_name,
        fields[list_position(header, 'Borough')] AS borough
    FROM (SELECT *, first(fields) OVER (ORDER BY line_no) AS header FROM zone_file_records)
    WHERE well_quoted AND len(fields) = len(header) AND location_id <= 32767
        AND regexp_full_match(fields[list_position(header, 'LocationID')], '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY line_no) = 1
), listed_trips AS NOT MATERIALIZED (
    SELECT * FROM trips
    WHERE pulocationid IN (SELECT location_id FROM zones) AND dolocationid IN (SELECT location_id FROM zones)
), hours AS NOT MATERIALIZED (
    SELECT h AS hour, printf('%02d:00', h) AS time_label,
        CASE WHEN h < 5 OR h > 20 THEN 'Night' WHEN h < 12 THEN 'Morning' WHEN h < 17 THEN 'Afternoon'
            ELSE 'Evening' END AS period_of_day,
        h IN (7, 8, 9, 16, 17, 18, 19) AS is_peak_hour
    FROM range(24) AS day (h)
), provider_names (hvfhs_license_num, known_name) AS NOT MATERIALIZED (
    VALUES ('HV0002', 'Juno'), ('HV0003', 'Uber'), ('HV0004', 'Via'), ('HV0005', 'Lyft')
), facts AS NOT MATERIALIZED (
    SELECT *, pickup_datetime::DATE AS full_date, rpad(dayname(pickup_datetime), 9, ' ') AS day_name,
        isodow(pickup_datetime) > 5 AS is_weekend
    FROM clean JOIN hours ON hours.hour = hour(pickup_datetime)
    WHERE hvfhs_license_num IS NOT NULL
        AND pu_location_id IN (SELECT location_id FROM zones) AND do_location_id IN (SELECT location_id FROM zones)
), fact_table AS NOT MATERIALIZED (
    SELECT strftime(full_date, '%Y%m%d')::INT AS date_id, hour AS time_id, pu_location_id, do_location_id, provider_id,
        pickup_datetime, dropoff_datetime, request_datetime, wait_time_minutes,
        trip_miles, trip_time_seconds, trip_duration_minutes,
        base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge, airport_fee, tips, driver_pay,
        cbd_congestion_fee, total_fare, shared_request_flag, shared_match_flag,
        list_has_any([pu_location_id, do_location_id], [1, 132, 138]) AS is_airport_trip
    FROM facts JOIN (
        SELECT hvfhs_license_num, row_number() OVER (ORDER BY hvfhs_license_num) AS provider_id
        FROM (SELECT DISTINCT hvfhs_license_num FROM clean WHERE hvfhs_license_num IS NOT NULL)
    ) USING (hvfhs_license_num)
), judged_trips AS NOT MATERIALIZED (
    SELECT *, list_filter([
        if(pickup_datetime IS NULL, 'missing_pickup', NULL),
        if(dropoff_datetime IS NULL, 'missing_dropoff', NULL),
        if(trip_miles IS NULL OR isnan(trip_miles) OR trip_miles < 0, 'bad_miles', NULL),
        if(trip_time IS NULL OR trip_time < 0, 'bad_time', NULL),
        if(pulocationid IS NULL OR dolocationid IS NULL, 'missing_location', NULL),
        if(base_passenger_fare IS NULL OR isnan(base_passenger_fare), 'missing_fare', NULL),
        if(driver_pay IS NULL OR isnan(driver_pay), 'missing_driver_pay', NULL),
        if(dropoff_datetime < pickup_datetime, 'dropoff_before_pickup', NULL),
        if(pickup_datetime > request_datetime + INTERVAL 2 HOUR, 'long_wait', NULL),
        if([trip_miles, trip_time, base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge, airport_fee,
            tips, driver_pay, cbd_congestion_fee].list_filter(lambda x: NOT isnan(x) AND abs(x) > 9999999).len() > 0,
            'out_of_range', NULL),
        if(hvfhs_license_num IS NULL, 'missing_license', NULL),
        if(pulocationid IS NOT NULL AND pulocationid NOT IN (SELECT location_id FROM zones)
            OR dolocationid IS NOT NULL AND dolocationid NOT IN (SELECT location_id FROM zones), 'unknown_zone', NULL)
    ], lambda reason: reason IS NOT NULL) AS broken
    FROM trip_records
)
