WITH measured AS (
    SELECT *
    FROM (
        UNPIVOT (SELECT source_table, trip_miles, trip_time::DOUBLE AS trip_time, base_passenger_fare, driver_pay
            FROM all_rows)
        ON COLUMNS(* EXCLUDE source_table) INTO NAME measure VALUE value
    )
    WHERE isfinite(value)
), deciles AS (
    SELECT measure, list_select(sorted, [(k * n + 9) // 10 FOR k IN range(1, 10)]) AS edges
    FROM (
        SELECT measure, list_sort(list(value)) AS sorted, count(*) AS n
        FROM measured
        WHERE source_table = 'trip_archive'
        GROUP BY measure
    )
), binned AS (
    SELECT measure, source_table, coalesce(len(list_filter(edges, lambda edge: edge < value)), 0) AS bin
    FROM measured LEFT JOIN deciles USING (measure)
    UNION ALL
    SELECT measure, 'neither', unnest(range(10))
    FROM unnest(['trip_miles', 'trip_time', 'base_passenger_fare', 'driver_pay']) AS measures (measure)
), shares AS (
    SELECT measure, count_if(source_table = 'trip_archive') AS a, count_if(source_table = 'trip_records') AS b,
        (a + 1) / (sum(a) OVER (PARTITION BY measure) + 10) AS old_share,
        (b + 1) / (sum(b) OVER (PARTITION BY measure) + 10) AS new_share
    FROM binned
    GROUP BY measure, bin
)
SELECT measure, sum(a) AS old_count, sum(b) AS new_count,
    if(old_count * new_count > 0, sum((new_share - old_share) * ln(new_share / old_share)), NULL) AS psi
FROM shares
GROUP BY measure
