SELECT unnest(['before', 'after']) AS layout, *
FROM (
    SELECT zone_name, borough, count(*) AS trip_count
    FROM facts JOIN zones ON location_id = pu_location_id
    GROUP BY ALL
    ORDER BY 3 DESC, 1, 2
    LIMIT 10
)
