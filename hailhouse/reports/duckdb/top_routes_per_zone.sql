SELECT pulocationid AS pu_location_id, period_of_day,
    row_number() OVER (origin ORDER BY count(*) DESC, dolocationid) AS route_rank,
    dolocationid AS do_location_id, count(*) AS trips, count(*) / sum(count(*)) OVER origin AS trip_share
FROM trip_records JOIN hours ON hours.hour = hour(pickup_datetime)
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, period_of_day, dolocationid
WINDOW origin AS (PARTITION BY pulocationid, period_of_day)
QUALIFY route_rank <= 3
