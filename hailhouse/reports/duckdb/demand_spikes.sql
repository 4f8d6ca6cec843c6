SELECT row_number() OVER (ORDER BY pickups - usual_pickups DESC, hour_start, location_id) AS spike_rank, *,
    pickups - usual_pickups AS excess
FROM (
    SELECT *, list_sort(list(pickups) OVER peers)[(count(*) OVER peers + 1) // 2] AS usual_pickups
    FROM (
        SELECT pulocationid AS location_id, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS pickups
        FROM trip_records
        WHERE pulocationid IS NOT NULL AND pickup_datetime IS NOT NULL
        GROUP BY ALL
    )
    WINDOW peers AS (PARTITION BY location_id, hour(hour_start), isodow(hour_start) > 5)
)
WHERE pickups > usual_pickups
QUALIFY spike_rank <= 100
