WITH trip_fits AS (
    SELECT length(COLUMNS('_num$')) <= 10,
        TRY_CAST(COLUMNS('locationid') AS SMALLINT) IS NOT NULL OR COLUMNS('locationid') <> COLUMNS('locationid'),
        trip_time >= -(2 ** 31) AND trip_time < 2 ** 31 AS trip_time,
        round(printf('%.15g', if(abs(trip_miles) > 1e9, 1e9, trip_miles))::DECIMAL(30, 12), 3).abs() < 1e7
            AS trip_miles,
        COLUMNS('_flag$') IN ('Y', 'N'),
        list_transform(
            [COLUMNS('fare|tolls|bcf|tax|surcharge|fee|tips|pay')],
            lambda x: round(printf('%.15g', if(abs(x) > 1e9, 1e9, x))::DECIMAL(30, 12), 2).abs() < 1e8
        )[1]
    FROM trips
), zone_fits AS (
    SELECT TRY_CAST(locationid AS SMALLINT) IS NOT NULL AS locationid, length(zone_name) <= 100 AS zone_name,
        length(borough) <= 50 AS borough
    FROM zone_lookup
), tallies AS (
    SELECT 'trip_records' AS table_name, *
    FROM (UNPIVOT (SELECT [count(COLUMNS(*)), count(nullif(COLUMNS(*), true))] FROM trip_fits) ON COLUMNS(*))
    UNION ALL
    SELECT 'zone_lookup', *
    FROM (UNPIVOT (SELECT [count(COLUMNS(*)), count(nullif(COLUMNS(*), true))] FROM zone_fits) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value[1] AS checked, value[2] AS violations FROM tallies
