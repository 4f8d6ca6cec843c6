"""CLI command handlers. Each function's name and docstring are used as its command's name and help text."""

from argparse import Namespace

from pyspark.sql import DataFrame

from hailhouse import schemas
from hailhouse.directory import OPTIONAL_TABLES, QUERIES
from hailhouse.models import supervised
from hailhouse.models.forecast import store_forecast
from hailhouse.models.specs import TRIP_MODELS, with_tipped
from hailhouse.operators.constraints import ConstraintError
from hailhouse.plans import layout
from hailhouse.quality import rejects
from hailhouse.quality.checks import profile_columns
from hailhouse.quality.runs import get_latest_run
from hailhouse.session import get_spark
from hailhouse.sources import parquet, zone_csv
from hailhouse.streaming import spells, totals
from hailhouse.streaming.batches import run_available_now
from hailhouse.streaming.ingest import distinct_trips, stage_trips
from hailhouse.warehouse import (
    Warehouse,
    current_trips,
    dimensions,
    modeled,
    staging,
    summary,
)
from hailhouse.warehouse import build as layers
from hailhouse.warehouse.gate import AuditedDeliveryLoader
from hailhouse.warehouse.loads import StagedLoads
from hailhouse.warehouse.retention import archive_expired_trips
from hailhouse.warehouse.run_log import RunLog
from hailhouse.warehouse.star import audit_star, build_star, reprocess_orphans
from hailhouse.warehouse.zone_history import apply_zone_snapshot

_STREAMS_WITH_ZONES = (totals.daily_revenue, totals.sliding_waits)
_STREAMS_WITHOUT_ZONES = (
    stage_trips,
    distinct_trips,
    totals.hourly_close,
    totals.zone_demand,
    spells.busy_spells,
)
STREAMS = {job.__name__: job for job in (*_STREAMS_WITHOUT_ZONES, *_STREAMS_WITH_ZONES)}


def build(args: Namespace) -> None:
    """Build every layer and the views from a trip file and a zone list."""
    layers.build_warehouse(_warehouse(args), args.trips, args.zones).show()


def profile(args: Namespace) -> None:
    """Show a file's row count, and each column's type and missing values."""
    _write_or_show(
        profile_columns(parquet.read_with_inferred_schema(get_spark(), args.trips)),
        args,
    )


def ingest(args: Namespace) -> None:
    """Load a trip file into staging."""
    schema = schemas.LEGACY_TRIP if args.older_layout else schemas.TRIP
    print(
        staging.ingest_file(
            _warehouse(args),
            args.trips,
            args.dataset,
            replace=args.replace,
            layout=schema,
        )
    )


def zones(args: Namespace) -> None:
    """Overwrite the zone dimension, or upsert a new CSV snapshot into it."""
    warehouse = _warehouse(args)
    if args.merge:
        changes = dimensions.merge_zone_file(
            warehouse, zone_csv.read_lines(warehouse.spark, args.zones)
        )
        changes.groupBy("action").count().show()
    else:
        layers.load_zones(warehouse, args.zones)


def edition(args: Namespace) -> None:
    """Record a zone snapshot in the zone history, effective from a given date."""
    warehouse = _warehouse(args)
    apply_zone_snapshot(
        warehouse, layers.read_zones(warehouse, args.zones), args.first_day
    )


def clean(args: Namespace) -> None:
    """Rebuild the modeled table from staging."""
    modeled.build_modeled(_warehouse(args))


def star(args: Namespace) -> None:
    """Rebuild the dimensions and the fact table from the modeled table."""
    build_star(_warehouse(args))


def deliveries(args: Namespace) -> None:
    """Incrementally load newly landed files through all layers."""
    layers.load_new_deliveries(_warehouse(args), _delivered(args), args.retract)


def gate(args: Namespace) -> None:
    """Audit newly landed files: stage those that pass and hold those that fail."""
    loader = AuditedDeliveryLoader(_warehouse(args), _delivered(args))
    loader.run()
    _write_or_show(loader.status(), args)


def expire(args: Namespace) -> None:
    """Archive trips before a given date from the fact table to cold storage."""
    print(f"{archive_expired_trips(_warehouse(args), args.keep_from):,} dates moved")


def merge(args: Namespace) -> None:
    """Merge landed files into the table that holds one current row per trip."""
    warehouse = _warehouse(args)
    if args.monthly:
        current_trips.merge_trips(
            warehouse, parquet.read_trip_file(warehouse.spark, args.monthly)
        )
    print(current_trips.merge_trips(warehouse, _delivered(args)))


def summarize(args: Namespace) -> None:
    """Update the daily revenue summary from the landed files."""
    warehouse = _warehouse(args)
    dim_zone = dimensions.read_zone_dimension(warehouse)
    if args.monthly:
        summary.apply_monthly_file(
            warehouse, parquet.read_trip_file(warehouse.spark, args.monthly), dim_zone
        )
    summary.apply_deliveries(warehouse, _delivered(args), dim_zone)


def quarantine(args: Namespace) -> None:
    """Split a trip file into rows valid for the fact table and quarantined rows with their reject reasons."""
    warehouse = _warehouse(args)
    trips = parquet.read_trip_file(warehouse.spark, args.trips)
    rejects.quarantine_invalid_trips(
        warehouse, trips, dimensions.read_zone_dimension(warehouse)
    )


def stream(args: Namespace) -> None:
    """Run a streaming job that updates staging or a live aggregate table as files land."""
    warehouse = _warehouse(args)
    job = STREAMS[args.job]
    schema = schemas.DELIVERED_TRIP if args.tagged else schemas.TRIP
    stream_df = parquet.read_stream_with_schema(
        warehouse.spark, args.landing, schema, args.files_per_batch
    )
    lookups = (
        [dimensions.read_zone_dimension(warehouse)]
        if job in _STREAMS_WITH_ZONES
        else []
    )
    writer = job(
        warehouse,
        stream_df if args.tagged else parquet.with_delivery_metadata(stream_df),
        *lookups,
    )
    if args.once:
        run_available_now(writer)
    else:
        writer.start().awaitTermination()


def dedupe(args: Namespace) -> None:
    """Deduplicate the staging table."""
    print(f"{StagedLoads(_warehouse(args)).fold_repeats():,} rows removed")


def readmit(args: Namespace) -> None:
    """Move orphan trips whose zones now exist into the fact table."""
    reprocess_orphans(_warehouse(args))


def compact(args: Namespace) -> None:
    """Compact the small files left by incremental loads, and list the paths that are no longer in use."""
    for path in layers.compact_tables(_warehouse(args), OPTIONAL_TABLES):
        print(path)


def status(args: Namespace) -> None:
    """Show the last ingest run and each table's row count."""
    warehouse = _warehouse(args)
    get_latest_run(RunLog(warehouse).read()).show()
    layers.count_table_rows(warehouse).show()


def audit(args: Namespace) -> None:
    """Validate all constraints on the stored star schema and reconcile trip counts across layers."""
    warehouse = _warehouse(args)
    violations = audit_star(warehouse).where("violations > 0").collect()
    errors = [
        f"{table} breaks {constraint} ({column}): {count} rows"
        for table, constraint, column, count in violations
    ]
    if (
        unreconciled_date_count := rejects.reconcile_stored_layers(warehouse)
        .where("NOT balanced")
        .count()
    ):
        errors.append(f"the layers don't add up on {unreconciled_date_count} dates")
    if errors:
        raise ConstraintError("; ".join(errors))
    print("all constraints hold and the layers add up")


def sql(args: Namespace) -> None:
    """Run a SQL statement over the warehouse's tables and views."""
    warehouse = _warehouse(args)
    layers.publish_catalog(warehouse, OPTIONAL_TABLES)
    _write_or_show(warehouse.spark.sql(args.statement), args)


def layouts(args: Namespace) -> None:
    """Copy the fact table into the alternative storage layouts and benchmark the reports on each."""
    _write_or_show(layout.benchmark_layouts(_warehouse(args)), args)


def train(args: Namespace) -> None:
    """Train and save a model on trips before the cutoff, and record its metrics on the remaining trips."""
    warehouse = _warehouse(args)
    trips = with_tipped(parquet.read_trip_file(warehouse.spark, args.trips))
    supervised.train_and_score(warehouse, TRIP_MODELS[args.model], trips, args.cutoff)


def score(args: Namespace) -> None:
    """Apply a stored model to a trip file."""
    warehouse = _warehouse(args)
    trips = with_tipped(parquet.read_trip_file(warehouse.spark, args.trips))
    _write_or_show(supervised.score(warehouse, TRIP_MODELS[args.model], trips), args)


def forecast(args: Namespace) -> None:
    """Forecast a week of hourly pickups per zone from earlier trips and store the result."""
    warehouse = _warehouse(args)
    trips = parquet.read_trip_file(warehouse.spark, args.trips)
    store_forecast(
        warehouse, trips, dimensions.read_zone_dimension(warehouse), args.first_day
    )


def query(args: Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    _write_or_show(QUERIES[args.name](get_spark(), args.data), args)


def queries(args: Namespace) -> None:
    """List the predefined queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name:28}{query_fn.__doc__.splitlines()[0]}")


def _warehouse(args: Namespace) -> Warehouse:
    return Warehouse(get_spark(), args.warehouse)


def _delivered(args: Namespace) -> DataFrame:
    if args.tagged:
        return parquet.read_validated(get_spark(), args.landing, schemas.DELIVERED_TRIP)
    return parquet.with_delivery_metadata(
        parquet.read_validated(get_spark(), args.landing, schemas.TRIP)
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
