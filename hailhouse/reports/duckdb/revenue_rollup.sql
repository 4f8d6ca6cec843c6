SELECT grouping(full_date, hvfhs_license_num, borough) AS rollup_level, full_date, hvfhs_license_num, borough,
    count(*) AS total_trips, sum(total_fare) AS total_revenue, sum(tips) AS total_tips,
    sum(driver_pay) AS total_driver_pay
FROM facts JOIN zones ON location_id = pu_location_id
GROUP BY CUBE (full_date, hvfhs_license_num, borough)
HAVING count(*) > 0
