"""Load status and audit reports based on the run log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailhouse.warehouse.run_log import FAILED, RUNNING, SUCCESS


def get_latest_run(run_log: DataFrame) -> DataFrame:
    """Return the row counts and status of the run with the highest ID."""
    runs = run_log.select(
        "run_id", "rows_read", "rows_loaded", "rejected_rows", "status"
    )
    return runs.orderBy(F.desc("run_id")).limit(1)


def audit_runs(run_log: DataFrame) -> DataFrame:
    """Summarize each dataset's runs by status, count those with inconsistent row counts, and assign a verdict."""
    succeeded = F.col("status") == SUCCESS
    dataset_stats = run_log.groupBy("dataset").agg(
        F.count("*").alias("runs"),
        F.count_if(succeeded).alias("success_runs"),
        F.count_if(F.col("status") == FAILED).alias("failed_runs"),
        F.count_if(F.col("status") == RUNNING).alias("open_runs"),
        F.count_if(
            succeeded & F.expr("(rows_read = rows_loaded + rejected_rows) IS NOT TRUE")
        ).alias("bad_counter_runs"),
        F.coalesce(F.sum(F.when(succeeded, F.col("rows_loaded"))), F.lit(0)).alias(
            "rows_loaded"
        ),
        F.max("run_id").alias("last_run_id"),
        F.max_by("status", "run_id").alias("last_status"),
    )
    verdict = (
        F.when(F.col("success_runs") == 0, "never_loaded")
        .when(F.col("success_runs") > 1, "loaded_repeatedly")
        .when(F.col("open_runs") + F.col("failed_runs") > 0, "leftovers_possible")
        .otherwise("ok")
    )
    return dataset_stats.withColumn("verdict", verdict)


def get_delivery_statuses(deliveries: DataFrame, run_log: DataFrame) -> DataFrame:
    """Classify each delivery as 'loaded', 'interrupted' or 'waiting'.

    The run log has no delivery IDs, so each run is matched to its file's latest delivery as of the run's
    start. Forward-filling the ID over a union of deliveries and runs avoids a many-to-many join.
    """
    delivery_events = deliveries.groupBy("delivery_id", "dataset").agg(
        F.min("delivered_at").alias("moment"), F.count("*").alias("row_count")
    )
    run_events = run_log.where("start_ts IS NOT NULL").selectExpr(
        "dataset", "start_ts AS moment", "run_id", "status"
    )
    dataset_window = Window.partitionBy("dataset")
    timeline_window = dataset_window.orderBy("moment", F.asc_nulls_last("delivery_id"))
    state = (
        F.when(F.count_if(F.col("status") == SUCCESS) > 0, "loaded")
        .when(F.count("run_id") > 0, "interrupted")
        .otherwise("waiting")
    )
    return (
        delivery_events.unionByName(run_events, allowMissingColumns=True)
        .withColumn(
            "delivery_id", F.last("delivery_id", ignorenulls=True).over(timeline_window)
        )
        .where("delivery_id IS NOT NULL")
        .groupBy("delivery_id", "dataset")
        .agg(
            F.min("moment").alias("delivered_at"),
            F.max("row_count").alias("row_count"),
            F.count("run_id").alias("runs"),
            F.max("run_id").alias("last_run_id"),
            state.alias("state"),
        )
        .withColumn(
            "superseded",
            F.col("delivery_id") < F.max("delivery_id").over(dataset_window),
        )
    )
