WITH requests AS (
    SELECT DISTINCT hvfhs_license_num AS license, pulocationid AS zone, request_datetime AS requested
    FROM trip_records
    WHERE requested IS NOT NULL
), gaps AS (
    SELECT hvfhs_license_num, dolocationid AS location_id, hour(dropoff_datetime) AS hour,
        epoch_us(requested) - epoch_us(dropoff_datetime) AS micros,
        CASE WHEN micros <= 3600000000 THEN micros / 1e6 END AS gap
    FROM (FROM trip_records WHERE COLUMNS(['hvfhs_license_num', 'dolocationid', 'dropoff_datetime']) IS NOT NULL)
    ASOF LEFT JOIN requests ON hvfhs_license_num = license AND dolocationid = zone AND dropoff_datetime < requested
)
SELECT hvfhs_license_num, location_id, hour, count(*) AS arrivals, count(gap) AS matched_arrivals,
    avg(gap) AS avg_gap_seconds, median(gap) AS median_gap_seconds
FROM gaps
GROUP BY ALL
