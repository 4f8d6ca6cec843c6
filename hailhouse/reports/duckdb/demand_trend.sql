WITH days AS (
    SELECT pulocationid AS location_id, pickup_datetime::DATE AS d, count(*) AS n FROM trip_records GROUP BY ALL
)
SELECT location_id, this.d AS pickup_date, this.n AS trips,
    sum(other.n) FILTER (this.d - other.d < 7) / 7 AS avg_7_days,
    sum(if(this.d - other.d = 7, other.n, 0)) AS trips_week_before,
    this.n / nullif(trips_week_before, 0) AS week_ratio,
    sum(other.n) FILTER (other.d >= date_trunc('month', this.d)) AS month_to_date
FROM days AS this JOIN days AS other USING (location_id)
WHERE other.d <= this.d
GROUP BY location_id, this.d, this.n
