"""Entry points that run the reporting views and layout benchmarks on an input directory."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hailhouse.plans import layout, views
from hailhouse.sources import inputs
from hailhouse.sources.scratch import materialize
from hailhouse.warehouse.adhoc import build_temp_warehouse, zones
from hailhouse.warehouse.tables import FACT_SUMMARY_COLUMNS, FACT_TRIP

_WEEKEND_START = datetime(2026, 1, 16, 17)
_WEEKEND_END = datetime(2026, 1, 19, 6)
_METRIC_COLUMNS = ("read_by", "rows_scanned", "run_seconds")


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts per calendar day, ranked by demand."""
    return _build_logical_star(spark, data_dir).view("v_daily_demand")


def five_busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five days with the most trips."""
    return _build_logical_star(spark, data_dir).view("v_top5_busiest_days")


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts per hour of day for weekdays and weekends."""
    return _build_logical_star(spark, data_dir).view("v_peak_hours")


def service_responsiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum, maximum and exact median wait time per hour of day."""
    return _build_logical_star(spark, data_dir).view("v_service_responsiveness")


def trip_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean speed, distance and duration per hour of day, with the count of unrealistic speeds."""
    return _build_logical_star(spark, data_dir).view("v_trip_efficiency")


def revenue_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals of fares, tips, fees and pay, and tips as a percentage of the base fare."""
    return _build_logical_star(spark, data_dir).view("v_revenue_components")


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten zones with the most pickups."""
    return _build_logical_star(spark, data_dir).view("v_top_pickup_zones")


def top_dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten zones with the most dropoffs."""
    return _build_logical_star(spark, data_dir).view("v_top_dropoff_zones")


def location_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent pairs of pickup and dropoff zone names."""
    return _build_logical_star(spark, data_dir).view("v_location_hotspots")


def publish_bi_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, publish its views, and query each by name to return its row count."""
    views.publish_views(build_temp_warehouse(spark, data_dir))
    return materialize(views.smoke_test_views(spark)).drop("checksum")


def layout_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts from the unpartitioned ('before') and time-partitioned ('after') fact tables."""
    report = layout.DAILY_TRIPS_SQL, layout.ALL_TRIPS
    return _compare_with_plain_layout(
        spark, data_dir, layout.BY_TIME, daily_trips=report
    ).drop(*_METRIC_COLUMNS)


def layout_top_pickup_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pickup zone names from the unpartitioned and zone-partitioned fact tables."""
    report = layout.TOP_PICKUP_NAMES_SQL, layout.ALL_TRIPS
    return _compare_with_plain_layout(
        spark, data_dir, layout.BY_ZONE, top_pickup_names=report
    ).drop(*_METRIC_COLUMNS)


def layout_dropoff_zone_reads(
    spark: SparkSession, data_dir: str, zone: int = 138
) -> DataFrame:
    """Return the trips for one dropoff zone from the unpartitioned and zone-partitioned fact tables."""
    columns = "trip_id, provider_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id"
    report = f"SELECT {columns} FROM {{trips}}", layout.dropoff_zone_filter(zone)
    return _compare_with_plain_layout(
        spark, data_dir, layout.BY_ZONE, dropoff_zone=report
    ).drop(*_METRIC_COLUMNS)


def layout_hour_range_reads(
    spark: SparkSession,
    data_dir: str,
    hour: int = 8,
    start: datetime = _WEEKEND_START,
    end: datetime = _WEEKEND_END,
) -> DataFrame:
    """Benchmark hour-of-day and pickup range filters on the unpartitioned and time-partitioned fact tables."""
    query = "SELECT count(*) AS total_trips, coalesce(sum(trip_time_seconds), 0) AS total_trip_seconds FROM {trips}"
    hour_filter = layout.pickup_hour_filter(hour)
    range_filter = layout.pickup_range_filter(start, end)
    return _compare_with_plain_layout(
        spark,
        data_dir,
        layout.BY_TIME,
        hour=(query, hour_filter),
        range=(query, range_filter),
    )


def layout_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure run time and data scanned per layout, for the views and for date, hour, range and zone filters."""
    return layout.benchmark_layouts(build_temp_warehouse(spark, data_dir))


def pickup_range_extract(
    spark: SparkSession,
    data_dir: str,
    start: datetime = _WEEKEND_START,
    end: datetime = _WEEKEND_END,
) -> DataFrame:
    """Extract trips in a pickup time range (by default, one long weekend) from the date-partitioned fact table."""
    fact_table = build_temp_warehouse(spark, data_dir)[FACT_TRIP]
    return (
        layout.pickup_range_filter(start, end)
        .read(layout.BY_DATE, fact_table)
        .select(*FACT_SUMMARY_COLUMNS)
    )


def _build_logical_star(spark: SparkSession, data_dir: str) -> views.Star:
    return views.Star.unstored(inputs.trips(spark, data_dir), zones(spark, data_dir))


def _compare_with_plain_layout(
    spark: SparkSession,
    data_dir: str,
    arranged: str,
    **reports: tuple[str, layout.TripFilter],
) -> DataFrame:
    """Run the reports on the unpartitioned and ``arranged`` layouts, and return their rows with query metrics."""
    warehouse = build_temp_warehouse(
        spark, data_dir, fact_spec=layout.LAYOUTS[layout.PLAIN]
    )
    layout_labels = {layout.PLAIN: "before", arranged: "after"}
    tables = layout.write_layouts(warehouse, *layout_labels, source=layout.PLAIN)
    results, timings_df = layout.compare_layouts(warehouse, tables, reports)
    labelled_dfs = (
        results[timing.query, timing.layout].selectExpr(
            f"'{layout_labels[timing.layout]}' AS layout",
            f"'{timing.query}' AS read_by",
            "*",
            f"{timing.rows_read}L AS rows_scanned",
            f"{timing.seconds!r}D AS run_seconds",
        )
        for timing in timings_df.collect()
    )
    return reduce(DataFrame.union, labelled_dfs)
