SELECT * EXCLUDE (source_table, delivery_id, dataset, delivered_at), count(*) AS copies
FROM all_staged
WHERE source_table = 'trip_records'
GROUP BY ALL
