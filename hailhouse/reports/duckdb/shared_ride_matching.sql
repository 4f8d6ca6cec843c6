SELECT *, requested / trips AS request_rate, matched / nullif(requested, 0) AS match_rate
FROM (
    SELECT hvfhs_license_num, hour(pickup_datetime) AS hour, count(*) AS trips,
        count(*) FILTER (shared_request_flag = 'Y') AS requested,
        count(*) FILTER (shared_request_flag = 'Y' AND shared_match_flag = 'Y') AS matched,
        count(*) FILTER (shared_request_flag IS DISTINCT FROM 'Y' AND shared_match_flag = 'Y') AS matched_unrequested
    FROM trip_records
    WHERE pickup_datetime IS NOT NULL AND hvfhs_license_num IS NOT NULL
    GROUP BY ALL
)
