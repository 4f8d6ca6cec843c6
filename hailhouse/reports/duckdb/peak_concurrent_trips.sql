SELECT hvfhs_license_num, date_trunc('hour', instant) AS hour_start, count(*) AS trips_started,
    max(under_way) AS peak_trips, first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM (
    SELECT *, sum(change) OVER (PARTITION BY hvfhs_license_num ORDER BY instant) AS under_way
    FROM (
        SELECT hvfhs_license_num, unnest([pickup_datetime, dropoff_datetime]) AS instant, unnest([1, -1]) AS change
        FROM trip_records
        WHERE hvfhs_license_num IS NOT NULL AND dropoff_datetime > pickup_datetime
    )
)
WHERE change = 1
GROUP BY ALL
