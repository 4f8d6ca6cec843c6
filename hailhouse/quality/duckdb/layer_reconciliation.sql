SELECT pickup_datetime::DATE AS pickup_date,
    count_if(layer = 'raw') AS raw_rows, count_if(layer = 'staged') AS staged_rows,
    count_if(layer = 'clean') AS clean_rows, count_if(layer = 'fact') AS fact_rows,
    sum(if(layer = 'clean', fare, 0)) AS clean_fare, sum(if(layer = 'fact', fare, 0)) AS fact_fare
FROM (
    SELECT 'raw' AS layer, pickup_datetime, 0 AS fare FROM trips
    UNION ALL SELECT 'staged', pickup_datetime, 0 FROM all_staged WHERE source_table = 'trip_records'
    UNION ALL SELECT 'clean', pickup_datetime, base_passenger_fare FROM clean
    UNION ALL SELECT 'fact', pickup_datetime, base_passenger_fare FROM facts
)
GROUP BY ALL
