SELECT pulocationid AS location_id, is_peak_hour, count(*) AS trips, quantile_cont(wait, 0.5) AS p50_seconds,
    quantile_cont(wait, 0.9) AS p90_seconds, quantile_cont(wait, 0.99) AS p99_seconds,
    avg((wait <= 600)::INT) AS share_within_10_minutes
FROM waits JOIN hours ON hours.hour = hour(pickup_datetime)
WHERE pulocationid IS NOT NULL
GROUP BY ALL
