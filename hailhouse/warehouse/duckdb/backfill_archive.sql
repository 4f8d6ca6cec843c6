SELECT * EXCLUDE (delivery_id, dataset, delivered_at) FROM all_staged WHERE source_table <> 'trip_deliveries'
