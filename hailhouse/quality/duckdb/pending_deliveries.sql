WITH landed AS (
    SELECT delivery_id, dataset, min(delivered_at) AS delivered_at, count(*) AS row_count
    FROM trip_deliveries
    GROUP BY ALL
), owned AS (
    SELECT run_id, status, delivery_id, dataset
    FROM etl_run_log JOIN landed USING (dataset)
    WHERE delivered_at <= start_ts
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY delivered_at DESC, delivery_id DESC) = 1
)
SELECT delivery_id, dataset, delivered_at, row_count, count(run_id) AS runs, max(run_id) AS last_run_id,
    CASE WHEN bool_or(status = 'SUCCESS') THEN 'loaded' WHEN runs > 0 THEN 'interrupted' ELSE 'waiting' END AS state,
    rank() OVER (PARTITION BY dataset ORDER BY delivery_id DESC) > 1 AS superseded
FROM landed LEFT JOIN owned USING (delivery_id, dataset)
GROUP BY delivery_id, dataset, delivered_at, row_count
