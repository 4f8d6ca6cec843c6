SELECT run_id, rows_read, rows_loaded, rejected_rows, status FROM etl_run_log QUALIFY run_id = max(run_id) OVER ()
