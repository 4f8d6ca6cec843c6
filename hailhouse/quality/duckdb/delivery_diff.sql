WITH landed AS (
    SELECT dataset, delivery_id, count(*) AS size FROM trip_deliveries GROUP BY ALL
), pairs AS (
    SELECT *, lag(delivery_id) OVER file AS previous_delivery_id, lag(size) OVER file AS previous_size
    FROM landed
    WINDOW file AS (PARTITION BY dataset ORDER BY delivery_id)
    QUALIFY previous_delivery_id IS NOT NULL
), kept AS (
    SELECT pairs.delivery_id, earlier.* EXCLUDE (delivery_id, delivered_at)
    FROM all_rows AS earlier
    JOIN pairs ON earlier.dataset = pairs.dataset AND earlier.delivery_id = previous_delivery_id
    INTERSECT ALL
    SELECT delivery_id, * EXCLUDE (delivery_id, delivered_at) FROM all_rows
)
SELECT dataset, delivery_id, previous_delivery_id,
    coalesce(n, 0) AS unchanged_rows, size - unchanged_rows AS added_rows,
    previous_size - unchanged_rows AS removed_rows, added_rows = 0 AND removed_rows = 0 AS identical
FROM pairs LEFT JOIN (SELECT dataset, delivery_id, count(*) AS n FROM kept GROUP BY ALL) USING (dataset, delivery_id)
