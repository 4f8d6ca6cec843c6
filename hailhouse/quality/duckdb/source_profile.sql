WITH nulls AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM trip_records) ON COLUMNS(*)),
missing AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM trips) ON COLUMNS(*))
SELECT lower(column_name) AS column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type) END AS data_type,
    (SELECT count(*) FROM trip_records) AS total_rows,
    missing.value AS missing_count,
    missing.value - nulls.value AS nan_count
FROM (DESCRIBE trip_records) JOIN nulls ON nulls.name = column_name JOIN missing ON missing.name = column_name
