"""Outlier detection for trips that pass validation but have implausible values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.domain import MAX_VALUE
from hailhouse.functions.clock import micros_between, month_id
from hailhouse.functions.exact import from_units, rounded_ratio, to_units
from hailhouse.functions.shapes import pushdown_barrier
from hailhouse.operators.quantiles import (
    discrete_quantile,
    value_counts,
    with_positions,
    with_positions_unsplit,
)
from hailhouse.sources.scratch import materialize
from hailhouse.warehouse import rules
from hailhouse.warehouse.measures import derive_fact_trips, with_measures

# Scale factor for representing tax rates as fixed-point integers.
_RATE_SCALE = 100_000


def find_speed_outliers(trips_df: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Return fact trips with an unrealistic metered speed, along with the speed derived from their timestamps.

    A plausible ``clock_speed_mph`` suggests an incorrect duration; an equally high one suggests an incorrect distance.
    """
    outliers_df = derive_fact_trips(trips_df, dim_zone).where("is_unrealistic_speed")
    elapsed_micros = micros_between("pickup_datetime", "dropoff_datetime")
    return outliers_df.selectExpr(
        "hvfhs_license_num",
        "pickup_datetime",
        "dropoff_datetime",
        "pu_location_id",
        "do_location_id",
        f"{from_units('millimiles', 3, 10)} AS trip_miles",
        "CAST(trip_time_seconds AS INT) AS trip_time_seconds",
        f"{rounded_ratio('millimiles * 3600', 'trip_time_seconds * 1000', 2, 20)} AS speed_mph",
        f"{rounded_ratio('millimiles * 3600 * 1000', elapsed_micros, 2, 20)} AS clock_speed_mph",
    )


def find_fare_outliers(
    trips_df: DataFrame, min_group_size: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Return fares more than ``iqr_multiplier`` IQRs below Q1 or above Q3 for their provider and mile band."""
    group_keys = ["hvfhs_license_num", "mile_band"]
    fares_df = trips_df.where(
        f"hvfhs_license_num IS NOT NULL AND trip_miles BETWEEN 0 AND {MAX_VALUE} "
        f"AND base_passenger_fare BETWEEN -{MAX_VALUE} AND {MAX_VALUE}"
    ).selectExpr(
        "*",
        "CAST(floor(trip_miles) AS INT) AS mile_band",
        f"{to_units('base_passenger_fare', 2)} AS fare",
    )
    quartiles_df = materialize(
        with_positions(value_counts(fares_df, group_keys, "fare"), group_keys)
        .where(F.col("group_size") >= min_group_size)
        .groupBy(*group_keys)
        .agg(discrete_quantile(0.25).alias("q1"), discrete_quantile(0.75).alias("q3"))
    )
    outliers_df = fares_df.join(quartiles_df, group_keys).where(
        f"greatest(fare - q3, q1 - fare) > {iqr_multiplier} * (q3 - q1)"
    )
    return outliers_df.selectExpr(
        "hvfhs_license_num",
        "pickup_datetime",
        "pulocationid",
        "dolocationid",
        "mile_band",
        *(
            f"{from_units(column, 2, 10)} AS {column}"
            for column in ("fare", "q1", "q3")
        ),
        "if(fare > q3, 'high', 'low') AS side",
    )


def find_sales_tax_outliers(
    trips_df: DataFrame, min_month_trips: int = 30
) -> DataFrame:
    """Return clean trips whose sales tax differs from the expected amount by more than both two cents and 1%.

    The taxable amount is the base fare plus tolls; no tax is due if it is zero or negative. An outlier means that
    either tax was not charged or the fare was adjusted after tax. The expected rate is the lower median across
    the month's trips with a positive taxable amount (``month_trips``). Months with fewer than ``min_month_trips``
    such trips, e.g. due to incorrect timestamps, fall back to the median across all months.
    """
    amounts = pushdown_barrier(
        taxable="base_passenger_fare_cents + tolls_cents", tax="sales_tax_cents"
    )
    clean_df = with_measures(rules.filter_clean_trips(trips_df)).selectExpr(
        "*", f"{month_id('pickup_datetime')} AS month", amounts
    )
    rate_expr = f"least(greatest(tax * {_RATE_SCALE} div taxable, 0), {_RATE_SCALE})"
    rate_counts = value_counts(clean_df.where("taxable > 0"), ["month"], rate_expr)
    # A null month marks the rollup across all months.
    rate_counts = rate_counts.groupingSets(
        [["month", "value"], ["value"]], "month", "value"
    )
    rate_counts = with_positions_unsplit(
        rate_counts.agg(F.sum("n").alias("n")), ["month"]
    ).groupBy("month")
    median_rates_df = materialize(
        rate_counts.agg(
            discrete_quantile(0.5).alias("month_rate"), F.sum("n").alias("month_trips")
        )
    )
    (overall_rate,) = (
        median_rates_df.where("month IS NULL")
        .selectExpr("coalesce(max(month_rate), 0)")
        .first()
    )
    return (
        clean_df.join(median_rates_df, "month", "left")
        .selectExpr(
            "*",
            f"if(month_trips >= {min_month_trips}, month_rate, {overall_rate}) AS rate",
        )
        .selectExpr(
            "*",
            f"(greatest(taxable, 0) * rate + {_RATE_SCALE // 2}) div {_RATE_SCALE} AS expected",
        )
        .where("abs(tax - expected) * 100 > greatest(200, expected)")
        .selectExpr(
            "hvfhs_license_num",
            "pickup_datetime",
            "pu_location_id",
            "do_location_id",
            f"{from_units('taxable', 2, 10)} AS taxable_amount",
            f"{from_units('tax', 2, 10)} AS sales_tax",
            f"{from_units('expected', 2, 10)} AS expected_tax",
            f"rate / {_RATE_SCALE} AS usual_rate",
            "coalesce(month_trips, 0) AS month_trips",
        )
    )
