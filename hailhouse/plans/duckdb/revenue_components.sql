SELECT *,
    round((total_tips * 10000000)::BIGINT // nullif((total_base_fare * 100)::BIGINT, 0) * 0.001, 2) AS tips_pct_of_fare
FROM (
    SELECT full_date, day_name, is_weekend, count(*) AS total_trips, sum(base_passenger_fare) AS total_base_fare,
        sum(tips) AS total_tips, sum(total_fare) AS total_revenue, sum(driver_pay) AS total_driver_pay,
        sum(tolls) AS total_tolls, sum(congestion_surcharge) AS total_congestion,
        sum(cbd_congestion_fee) AS total_cbd_fee
    FROM facts
    GROUP BY ALL
)
