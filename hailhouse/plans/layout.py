"""Physical layouts of the fact table, the Parquet counterpart of database indexes.

Each layout partitions the trips so that filtered reads benefit from partition pruning:

- by date (the fact table's default): one partition per pickup date, sorted by pickup time;
- by time: one partition per date and six-hour period, sorted by pickup time, for range and hour-of-day filters;
- by zone: a grid of pickup by dropoff zone buckets, so a filter on either zone scans one row or column.
  Adjacent IDs fall in different partitions, and the busiest zone is spread across a whole grid row.

Within a partition, the sort order enables Parquet row group skipping. Full scans do not benefit from any layout.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.plans.metrics import run_with_metrics
from hailhouse.plans.views import VIEWS, Star
from hailhouse.sources.frames import create_local_df
from hailhouse.sources.table import Partitioning, Table, TableSpec
from hailhouse.warehouse.store import Warehouse
from hailhouse.warehouse.tables import FACT_TRIP

log = logging.getLogger(__name__)

PLAIN = "plain"
BY_DATE = "by_date"
BY_TIME = "by_time"
BY_ZONE = "by_zone"

_HOURS_PER_FOLDER, _GRID = 6, 8
_TIME_PARTITIONING = Partitioning(
    "time_cell", "bigint", f"date_id * 100L + time_id div {_HOURS_PER_FOLDER}"
)
_ZONE_PARTITIONING = Partitioning(
    "zone_cell",
    "int",
    f"pmod(pu_location_id, {_GRID}) * 100 + pmod(do_location_id, {_GRID})",
)

LAYOUTS = {
    PLAIN: replace(FACT_TRIP, name="fact_trip_plain", partitioning=None, sort_by=()),
    BY_DATE: FACT_TRIP,
    BY_TIME: replace(
        FACT_TRIP, name="fact_trip_by_time", partitioning=_TIME_PARTITIONING
    ),
    BY_ZONE: replace(
        FACT_TRIP,
        name="fact_trip_by_zone",
        partitioning=_ZONE_PARTITIONING,
        sort_by=("pu_location_id", "do_location_id"),
    ),
}

LAYOUT_TIMINGS = TableSpec(
    "analytics",
    "layout_timings",
    {
        "query": "string",
        "layout": "string",
        "seconds": "double",
        "files": "bigint",
        "file_bytes": "bigint",
        "rows_read": "bigint",
        "plan": "string",
        "result_rows": "bigint",
        "measured_at": "timestamp_ntz",
    },
    appendable=True,
)

DAILY_TRIPS_SQL = """
    SELECT full_date, total_trips
    FROM (SELECT date_id, count(*) AS total_trips FROM {trips} GROUP BY date_id) {join_dim_date}"""

TOP_PICKUP_NAMES_SQL = """
    SELECT zone_name, borough, sum(trips) AS trip_count
    FROM (SELECT pu_location_id AS location_id, count(*) AS trips FROM {trips} GROUP BY pu_location_id)
    JOIN {dim_zone} USING (location_id)
    GROUP BY zone_name, borough
    ORDER BY trip_count DESC, zone_name, borough
    LIMIT 10"""

_HOURLY_FARES_SQL = "SELECT time_id, count(*) AS trips, sum(total_fare) AS fares FROM {trips} GROUP BY time_id"


@dataclass(frozen=True)
class TripFilter:
    """A SQL row filter (``condition``) with optional partition pruning predicates per layout (``folders``)."""

    condition: str = "true"
    folders: Mapping[str, Callable[[int], bool]] = field(default_factory=dict)

    def read(self, layout: str, table: Table) -> DataFrame:
        predicate = self.folders.get(layout)
        partitions = (
            [name for name in table.partitions() if predicate(int(name))]
            if predicate
            else None
        )
        return table.read(partitions).where(self.condition)


ALL_TRIPS = TripFilter()


def pickup_range_filter(start: datetime, end: datetime) -> TripFilter:
    """Build a filter for pickups from ``start`` (inclusive) to ``end`` (exclusive)."""
    first, last = (
        int(f"{ts:%Y%m%d}{ts.hour // _HOURS_PER_FOLDER:02}")
        for ts in (start, end - datetime.resolution)
    )
    return TripFilter(
        f"pickup_datetime >= TIMESTAMP_NTZ '{start}' AND pickup_datetime < TIMESTAMP_NTZ '{end}'",
        {
            BY_DATE: lambda date_id: first // 100 <= date_id <= last // 100,
            BY_TIME: lambda cell: first <= cell <= last,
        },
    )


def pickup_hour_filter(hour: int) -> TripFilter:
    return TripFilter(
        f"time_id = {hour}",
        {BY_TIME: lambda cell: cell % 100 == hour // _HOURS_PER_FOLDER},
    )


def pickup_zone_filter(zone_id: int) -> TripFilter:
    return TripFilter(
        f"pu_location_id = {zone_id}",
        {BY_ZONE: lambda cell: cell // 100 == zone_id % _GRID},
    )


def dropoff_zone_filter(zone_id: int) -> TripFilter:
    return TripFilter(
        f"do_location_id = {zone_id}",
        {BY_ZONE: lambda cell: cell % 100 == zone_id % _GRID},
    )


def write_layouts(
    warehouse: Warehouse, *layouts: str, source: str = BY_DATE
) -> dict[str, Table]:
    """Copy the full fact table from the ``source`` layout to the other given layouts; return the tables by layout."""
    tables = {name: warehouse[LAYOUTS[name]] for name in layouts}
    source_df = warehouse[LAYOUTS[source]].read()
    if copy_jobs := [
        partial(table.replace, source_df)
        for name, table in tables.items()
        if name != source
    ]:
        warehouse.run_together(*copy_jobs)
    return tables


def benchmark_layouts(warehouse: Warehouse) -> DataFrame:
    """Benchmark each layout on the nine views and on drill-downs into the busiest date, hour and zones."""
    tables = write_layouts(warehouse, PLAIN, BY_DATE, BY_TIME, BY_ZONE)
    modes = (
        F.mode(name, deterministic=True)
        for name in ("date_id", "time_id", "pu_location_id", "do_location_id")
    )
    date_id, hour, pickup_zone_id, dropoff_zone_id = (
        tables[PLAIN].read().select(*modes).fillna(0).first()
    )
    day_start = datetime.strptime(f"{date_id or 19700101:08}", "%Y%m%d")
    drill_downs = {
        "one_date": pickup_range_filter(day_start, day_start + timedelta(days=1)),
        "one_pickup_range": pickup_range_filter(
            day_start + timedelta(hours=17), day_start + timedelta(hours=30)
        ),
        "one_hour": pickup_hour_filter(hour),
        "one_pickup_zone": pickup_zone_filter(pickup_zone_id),
        "one_dropoff_zone": dropoff_zone_filter(dropoff_zone_id),
    }
    reports = {name: (statement, ALL_TRIPS) for name, statement in VIEWS.items()}
    reports |= {
        name: (_HOURLY_FARES_SQL, trip_filter)
        for name, trip_filter in drill_downs.items()
    }
    _, timings_df = compare_layouts(warehouse, tables, reports)
    return timings_df.drop("plan", "measured_at")


def compare_layouts(
    warehouse: Warehouse,
    tables: Mapping[str, Table],
    reports: Mapping[str, tuple[str, TripFilter]],
) -> tuple[dict[tuple[str, str], DataFrame], DataFrame]:
    """Run each report on each layout. A report pairs a SQL template, in the views' format, with a trip filter.

    Returns the results keyed by (report, layout) and the metrics, which are also appended to the timings
    table. Each query gets a warm-up run so that code generation and cold caches do not bias the timings.
    """
    results, timing_rows = {}, []
    for name, (statement, trip_filter) in reports.items():
        for layout, table in tables.items():
            results[name, layout] = report_df = Star.stored(
                warehouse, trip_filter.read(layout, table)
            ).sql(statement)
            run_with_metrics(report_df, table.path)
            row_count, metrics = run_with_metrics(report_df, table.path)
            log.info(
                "%s on layout %s: %.2f s, %d rows read",
                name,
                layout,
                metrics.seconds,
                metrics.rows_read,
            )
            timing_rows.append((name, layout, *metrics, row_count, datetime.now()))
    timings_df = create_local_df(warehouse.spark, timing_rows, LAYOUT_TIMINGS.columns)
    warehouse[LAYOUT_TIMINGS].append(timings_df.coalesce(1))
    return results, timings_df
