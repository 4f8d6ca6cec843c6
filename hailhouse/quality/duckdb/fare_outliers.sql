WITH fares AS (
    SELECT hvfhs_license_num, pickup_datetime, pulocationid, dolocationid, floor(trip_miles)::INT AS mile_band,
        round(printf('%.15g', base_passenger_fare)::DECIMAL(30, 20), 2) AS fare
    FROM trips
    WHERE hvfhs_license_num IS NOT NULL AND trip_miles BETWEEN 0 AND 9999999 AND abs(base_passenger_fare) <= 9999999
), quartiles AS (
    SELECT hvfhs_license_num, mile_band, list_sort(list(fare))[ceil(count(*) / 4)::BIGINT] AS q1,
        list_sort(list(fare))[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM fares
    GROUP BY hvfhs_license_num, mile_band
    HAVING count(*) >= 20
)
SELECT *, if(fare < q1, 'low', 'high') AS side
FROM fares JOIN quartiles USING (hvfhs_license_num, mile_band)
WHERE fare NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
