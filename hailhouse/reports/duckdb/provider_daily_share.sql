SELECT pickup_date, hvfhs_license_num, coalesce(known_name, 'Unknown') AS provider_name, n AS trips,
    n / sum(n) OVER (PARTITION BY pickup_date) AS trip_share,
    rank() OVER (PARTITION BY pickup_date ORDER BY n DESC) AS share_rank
FROM (SELECT pickup_datetime::DATE AS pickup_date, hvfhs_license_num, count(*) AS n FROM trips GROUP BY ALL)
LEFT JOIN provider_names USING (hvfhs_license_num)
WHERE pickup_date IS NOT NULL AND hvfhs_license_num IS NOT NULL
