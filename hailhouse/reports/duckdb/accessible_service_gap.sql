SELECT *, wav_median_wait / nullif(other_median_wait, 0) AS wait_ratio
FROM (
    SELECT borough, count_if(wav) AS wav_trips, count_if(NOT wav) AS other_trips,
        count(*) FILTER (wav AND wav_match_flag = 'Y') AS wav_served,
        median(wait) FILTER (wav) AS wav_median_wait, median(wait) FILTER (NOT wav) AS other_median_wait
    FROM (SELECT *, wav_request_flag IS NOT DISTINCT FROM 'Y' AS wav FROM waits)
    JOIN zones ON location_id = pulocationid
    GROUP BY borough
)
