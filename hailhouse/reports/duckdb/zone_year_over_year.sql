SELECT location_id, old_trips, new_trips, old_trips / nullif(sum(old_trips) OVER (), 0) AS old_share,
    new_trips / nullif(sum(new_trips) OVER (), 0) AS new_share, new_share / nullif(old_share, 0) AS share_ratio,
    old_mph, new_mph
FROM (
    SELECT pulocationid AS location_id, count_if(is_old) AS old_trips, count_if(NOT is_old) AS new_trips,
        3600 * sum(trip_miles) FILTER (is_old AND moving) / sum(trip_time) FILTER (is_old AND moving) AS old_mph,
        3600 * sum(trip_miles) FILTER (NOT is_old AND moving) / sum(trip_time) FILTER (NOT is_old AND moving) AS new_mph
    FROM (
        SELECT *, source_table = 'trip_archive' AS is_old,
            trip_miles > 0 AND trip_time > 0 AND greatest(trip_miles, trip_time) <= 9999999 AS moving
        FROM all_rows
        WHERE source_table <> 'trip_deliveries' AND pulocationid IS NOT NULL
    )
    GROUP BY ALL
)
