WITH landed AS (
    SELECT delivery_id, dataset, count(*) AS rows_read FROM trip_deliveries GROUP BY ALL
), main_dates AS (
    SELECT delivery_id, dataset, pickup_datetime::DATE AS main_date, max(pickup_datetime) AS last_pickup,
        sum(count(*)) OVER (PARTITION BY delivery_id, dataset)::BIGINT AS valid_rows
    FROM all_staged
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY delivery_id, dataset ORDER BY count(*) DESC, main_date) = 1
)
SELECT delivery_id, dataset, rows_read, rows_read - coalesce(valid_rows, 0) AS rejected_rows, main_date, last_pickup,
    CASE WHEN hour(last_pickup) < 20 THEN 'cut_short' WHEN rejected_rows * 20 > rows_read THEN 'too_dirty'
        ELSE 'published' END AS verdict,
    if(verdict = 'published', valid_rows, 0) AS staged_rows,
    if(verdict = 'published', 0, rows_read) AS held_rows
FROM landed LEFT JOIN main_dates USING (delivery_id, dataset)
