-- Mean speed, distance and duration per hour of day, of the trips that moved at all.
-- The mean speed is a double, so it is read at 15 significant digits before it is rounded.
WITH hours AS (
    SELECT time_id,
           count(*) AS total_trips,
           CAST(format_string('%.14e', avg(millimiles * 36 / (trip_time_seconds * 10D))) AS DECIMAL(18, 2))
               AS avg_speed_mph,
           count_if(is_unrealistic_speed) AS unrealistic_speed_count,
           CAST(sum(millimiles) * 0.001 / count(*) AS DECIMAL(10, 3)) AS avg_trip_miles,
           CAST(sum(duration_centiminutes) * 0.01 / count(*) AS DECIMAL(10, 2)) AS avg_duration_minutes
    FROM {trips}
    WHERE millimiles > 0 AND trip_time_seconds > 0
    GROUP BY time_id
)
SELECT hour, time_label, period_of_day, is_peak_hour, hours.* EXCEPT (time_id)
FROM hours JOIN {dim_time} USING (time_id)
ORDER BY hour
