SELECT *,
    CASE WHEN success_runs = 0 THEN 'never_loaded' WHEN success_runs > 1 THEN 'loaded_repeatedly'
        WHEN open_runs > 0 OR failed_runs > 0 THEN 'leftovers_possible' ELSE 'ok' END AS verdict
FROM (
    SELECT dataset, count(*) AS runs,
        count(*) FILTER (status = 'SUCCESS') AS success_runs,
        count(*) FILTER (status = 'FAILED') AS failed_runs,
        count(*) FILTER (status = 'RUNNING') AS open_runs,
        count(*) FILTER (status = 'SUCCESS' AND rows_read::BIGINT - log.rows_loaded - rejected_rows IS DISTINCT FROM 0)
            AS bad_counter_runs,
        sum(if(status = 'SUCCESS', coalesce(log.rows_loaded, 0), 0)) AS rows_loaded,
        max(run_id) AS last_run_id,
        last(status ORDER BY run_id) AS last_status
    FROM etl_run_log AS log
    GROUP BY dataset
)
