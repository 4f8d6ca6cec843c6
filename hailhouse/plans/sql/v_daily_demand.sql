-- Trips per calendar day, ranked by demand. The window runs over one row per day.
WITH days AS (
    SELECT date_id, count(*) AS total_trips FROM {trips} GROUP BY date_id
)
SELECT full_date, day_name, is_weekend, total_trips,
       CAST(rank() OVER (ORDER BY total_trips DESC) AS BIGINT) AS demand_rank
FROM days {join_dim_date}
ORDER BY full_date
