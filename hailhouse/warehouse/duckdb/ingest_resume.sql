SELECT delivery_id, dataset, rows_read, coalesce(staged, 0) AS rows_loaded, rows_read - rows_loaded AS rejected_rows,
    rows_loaded AS staged_rows, 1 AS success_runs
FROM (SELECT delivery_id, dataset, count(*) AS rows_read FROM trip_deliveries GROUP BY ALL)
LEFT JOIN (SELECT delivery_id, dataset, count(*) AS staged FROM all_staged GROUP BY ALL) USING (delivery_id, dataset)
