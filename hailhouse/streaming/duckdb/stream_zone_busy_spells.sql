WITH pickups AS (
    SELECT pulocationid AS location_id, pickup_datetime AS pickup,
        pickup > lag(pickup_datetime) OVER (PARTITION BY pulocationid ORDER BY pickup_datetime) + INTERVAL 10 MINUTE
            AS after_gap
    FROM trips
    WHERE pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
)
SELECT location_id, min(pickup) AS spell_start, max(pickup) AS spell_end, count(*) AS trips
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY location_id ORDER BY pickup) AS spell FROM pickups)
GROUP BY location_id, spell
