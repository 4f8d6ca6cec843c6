-- The wait for a car per hour of day.
-- A wait is one of the 12,001 hundredths of a minute up to two hours, so the exact median works on
-- a histogram of at most that many rows per hour. It is whole or ends in a half, which ceil rounds.
WITH waits AS (
    SELECT time_id, wait_centiminutes AS wait, count(*) AS trips
    FROM {trips}
    WHERE wait_centiminutes >= 0
    GROUP BY time_id, wait_centiminutes
), hours AS (
    SELECT time_id,
           sum(trips) AS total_trips,
           CAST(sum(wait * trips) * 0.01 / sum(trips) AS DECIMAL(10, 2)) AS avg_wait_minutes,
           CAST(min(wait) * 0.01 AS DECIMAL(10, 2)) AS min_wait_minutes,
           CAST(max(wait) * 0.01 AS DECIMAL(10, 2)) AS max_wait_minutes,
           CAST(ceil(percentile(wait, 0.5, trips)) * 0.01 AS DECIMAL(10, 2)) AS median_wait_minutes
    FROM waits
    GROUP BY time_id
)
SELECT hour, time_label, period_of_day, is_peak_hour, hours.* EXCEPT (time_id)
FROM hours JOIN {dim_time} USING (time_id)
ORDER BY hour
