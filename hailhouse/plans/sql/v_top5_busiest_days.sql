-- The five days with the most trips. The earlier day wins a tie.
WITH days AS (
    SELECT date_id, count(*) AS total_trips FROM {trips} GROUP BY date_id
)
SELECT full_date, day_name, is_weekend, total_trips
FROM days {join_dim_date}
ORDER BY total_trips DESC, full_date
LIMIT 5
