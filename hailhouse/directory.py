"""Central registry of the predefined queries and optional tables from all packages."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hailhouse.models import forecast, registry
from hailhouse.models import queries as models
from hailhouse.plans import layout
from hailhouse.plans import queries as plans
from hailhouse.quality import queries as quality
from hailhouse.quality import rejects
from hailhouse.reports import queries as reports
from hailhouse.streaming import ingest, spells, totals
from hailhouse.streaming import queries as streaming
from hailhouse.warehouse import current_trips, gate, summary, tables, zone_history
from hailhouse.warehouse import queries as warehouse

# Each query takes a session and an input directory, and returns a DataFrame.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (warehouse, plans, quality, reports, streaming, models)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

# Tables that exist only after the job that writes them has run.
OPTIONAL_TABLES = (
    current_trips.TRIP_CURRENT,
    gate.DELIVERY_AUDITS,
    gate.TRIP_HELD,
    tables.FACT_TRIP_COLD,
    zone_history.ZONE_SNAPSHOTS,
    zone_history.ZONE_HISTORY,
    summary.DAILY_SUMMARY,
    summary.DAILY_SUMMARY_BY_FILE,
    rejects.TRIP_ACCEPTED,
    rejects.TRIP_QUARANTINE,
    layout.LAYOUT_TIMINGS,
    ingest.BATCH_LOG,
    ingest.TRIP_DISTINCT,
    totals.LIVE_REVENUE,
    totals.LIVE_DEMAND,
    totals.LIVE_WAITS,
    totals.LIVE_HOURS,
    totals.LATE_TRIPS,
    spells.BUSY_SPELLS,
    registry.MODEL_WEIGHTS,
    registry.MODEL_METRICS,
    forecast.DEMAND_FORECAST,
)
