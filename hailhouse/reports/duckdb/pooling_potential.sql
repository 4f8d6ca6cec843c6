WITH departures AS (
    SELECT DISTINCT hvfhs_license_num, dispatching_base_num, pickup_datetime, dropoff_datetime,
        pulocationid AS pu_location_id, dolocationid AS do_location_id
    FROM trip_records
    WHERE pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
), partnered AS (
    SELECT own.*, count(*) - 1 AS partners
    FROM departures AS own JOIN departures AS other USING (pu_location_id, do_location_id)
    WHERE abs(epoch_us(own.pickup_datetime) - epoch_us(other.pickup_datetime)) <= 300000000
    GROUP BY ALL
)
SELECT pu_location_id, do_location_id, count(*) AS trips, count(*) FILTER (partners > 0) AS poolable_trips,
    poolable_trips / trips AS poolable_share, (sum(partners) // 2)::BIGINT AS partner_pairs,
    max(partners) AS max_partners
FROM partnered
GROUP BY 1, 2
