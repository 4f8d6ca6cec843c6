WITH amounts AS (
    SELECT *, ((base_passenger_fare + tolls) * 100)::HUGEINT AS taxable_cents,
        CASE WHEN taxable_cents > 0
            THEN least(greatest((sales_tax * 100)::HUGEINT * 100000 // taxable_cents, 0), 100000) END AS own_rate
    FROM clean
), months AS (
    SELECT last_day(pickup_datetime) AS month, count(own_rate) AS month_trips,
        CASE WHEN month_trips >= 30 THEN quantile_disc(own_rate, 0.5)
            ELSE (SELECT coalesce(quantile_disc(own_rate, 0.5), 0) FROM amounts) END AS rate
    FROM amounts
    GROUP BY 1
)
SELECT hvfhs_license_num, pickup_datetime, pu_location_id, do_location_id,
    base_passenger_fare + tolls AS taxable_amount, sales_tax,
    ((greatest(taxable_cents, 0) * rate + 50000) // 100000)::BIGINT * 0.01 AS expected_tax,
    rate / 100000 AS usual_rate, month_trips
FROM amounts JOIN months ON month = last_day(pickup_datetime)
WHERE abs(sales_tax - expected_tax) > greatest(0.02, expected_tax * 0.01)
