SELECT delivery_id, dataset, * EXCLUDE (source_table, delivery_id, dataset, delivered_at)
FROM all_staged AS staged
WHERE delivery_id = (SELECT max(delivery_id) FROM trip_deliveries WHERE dataset = staged.dataset)
