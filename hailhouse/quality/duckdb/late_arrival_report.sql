SELECT delivery_id,
    CASE WHEN lag_days > 7 THEN 'older' WHEN lag_days > 1 THEN 'within_week' WHEN lag_days >= 0 THEN 'on_time'
        WHEN lag_days < 0 THEN 'future' ELSE 'unknown' END AS lateness,
    count(*) AS trips, count(DISTINCT pickup_datetime::DATE) AS pickup_dates, max(lag_days) AS max_lag_days
FROM (SELECT *, delivered_at::DATE - pickup_datetime::DATE AS lag_days FROM trip_deliveries)
GROUP BY ALL
