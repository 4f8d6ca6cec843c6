-- Exact daily totals of fares, tips, fees and pay, and tips as a percentage of the base fare.
WITH days AS (
    SELECT date_id,
           count(*) AS total_trips,
           CAST(sum(base_passenger_fare_cents) * 0.01 AS DECIMAL(20, 2)) AS total_base_fare,
           CAST(sum(tips_cents) * 0.01 AS DECIMAL(20, 2)) AS total_tips,
           CAST(sum(total_fare_cents) * 0.01 AS DECIMAL(20, 2)) AS total_revenue,
           CAST(sum(driver_pay_cents) * 0.01 AS DECIMAL(20, 2)) AS total_driver_pay,
           CAST(sum(tolls_cents) * 0.01 AS DECIMAL(20, 2)) AS total_tolls,
           CAST(sum(congestion_surcharge_cents) * 0.01 AS DECIMAL(20, 2)) AS total_congestion,
           CAST(sum(cbd_congestion_fee_cents) * 0.01 AS DECIMAL(20, 2)) AS total_cbd_fee
    FROM {trips}
    GROUP BY date_id
)
SELECT full_date, day_name, is_weekend, days.* EXCEPT (date_id),
       CAST(round(try_divide(total_tips, total_base_fare), 4) * 100 AS DECIMAL(20, 2)) AS tips_pct_of_fare
FROM days {join_dim_date}
ORDER BY full_date
