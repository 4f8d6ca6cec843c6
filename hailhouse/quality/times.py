"""Cross-check metered trip durations against timestamps, and impute missing values in either."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.domain import MAX_VALUE
from hailhouse.functions.clock import seconds_between
from hailhouse.functions.values import not_null
from hailhouse.warehouse import rules

_ELAPSED_SECONDS_EXPR = seconds_between("pickup_datetime", "dropoff_datetime")


def count_duration_mismatches(
    trips: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Count trips whose metered duration is longer or shorter than the elapsed time, per license and pickup date.

    Many mismatches on one day indicate a faulty provider export, making that day's speeds unreliable.
    """
    duration_diffs = trips.where(
        not_null("pickup_datetime", "dropoff_datetime", "trip_time")
    ).selectExpr(
        "hvfhs_license_num",
        "CAST(pickup_datetime AS DATE) AS pickup_date",
        f"trip_time - {_ELAPSED_SECONDS_EXPR} AS excess",
    )
    daily_counts = duration_diffs.groupBy("hvfhs_license_num", "pickup_date").agg(
        F.count("*").alias("trips"),
        F.count_if(F.col("excess") > tolerance_seconds).alias("meter_longer"),
        F.count_if(F.col("excess") < -tolerance_seconds).alias("meter_shorter"),
    )
    return daily_counts.selectExpr(
        "*", "(meter_longer + meter_shorter) / trips AS mismatch_share"
    )


def impute_missing_times(trips: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Impute a missing pickup, dropoff or duration and return the repaired trips that pass every rule.

    The missing value is derived from the other two, and ``restored_column`` names the imputed column.
    The result follows the trip file schema, so it can be stored and ingested like a trip file.
    """
    missing_column = (
        F.when(F.isnull("pickup_datetime"), "pickup_datetime")
        .when(F.isnull("dropoff_datetime"), "dropoff_datetime")
        .when(F.isnull("trip_time"), "trip_time")
    )
    metered_interval = (
        f"INTERVAL 1 SECOND * if(trip_time BETWEEN 0 AND {MAX_VALUE}, trip_time, NULL)"
    )
    imputed = trips.where(missing_column.isNotNull()).withColumns(
        {
            "pickup_datetime": F.expr(
                f"coalesce(pickup_datetime, dropoff_datetime - {metered_interval})"
            ),
            "dropoff_datetime": F.expr(
                f"coalesce(dropoff_datetime, pickup_datetime + {metered_interval})"
            ),
            "trip_time": F.expr(f"coalesce(trip_time, floor({_ELAPSED_SECONDS_EXPR}))"),
            "restored_column": missing_column,
        }
    )
    return rules.filter_accepted_trips(imputed, dim_zone)
