-- Trips per hour of day, on weekdays and at weekends.
WITH cells AS (
    SELECT date_id, time_id, count(*) AS trips FROM {trips} GROUP BY date_id, time_id
)
SELECT hour, time_label, period_of_day, is_peak_hour,
       sum(if(is_weekend, 0, trips)) AS weekday_trips,
       sum(if(is_weekend, trips, 0)) AS weekend_trips,
       sum(trips) AS total_trips
FROM cells {join_dim_date} JOIN {dim_time} USING (time_id)
GROUP BY ALL
ORDER BY hour
