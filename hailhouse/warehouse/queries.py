"""ETL jobs that each load an input directory into a temporary warehouse and return the stored result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailhouse import schemas
from hailhouse.functions.clock import time_id
from hailhouse.operators.numbering import count_ids_by_block
from hailhouse.sources import inputs
from hailhouse.sources.scratch import materialize
from hailhouse.sources.table import TARGET_FILE_BYTES
from hailhouse.warehouse import (
    build,
    current_trips,
    dimensions,
    modeled,
    rules,
    staging,
    star,
    summary,
)
from hailhouse.warehouse.adhoc import build_temp_warehouse, zones
from hailhouse.warehouse.deliveries import DELIVERY_KEY, DeliveryLoader
from hailhouse.warehouse.dimensions import overwrite_dimension
from hailhouse.warehouse.gate import AuditedDeliveryLoader
from hailhouse.warehouse.loads import StagedLoads
from hailhouse.warehouse.retention import archive_expired_trips
from hailhouse.warehouse.run_log import RunLog
from hailhouse.warehouse.store import Warehouse
from hailhouse.warehouse.tables import (
    DIM_DATE,
    DIM_PROVIDER,
    DIM_TIME,
    DIM_ZONE,
    FACT_SUMMARY_COLUMNS,
    FACT_TRIP,
    FACT_TRIP_COLD,
    TRIP_CLEAN,
    TRIP_RAW,
)
from hailhouse.warehouse.zone_history import (
    ZONE_HISTORY,
    apply_zone_snapshot,
    pickups_by_zone_version,
)

MONTHLY_DATASET = "trips_2026-01.parquet"


def warehouse_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers and views, and return each table's row count."""
    paths = inputs.path(data_dir, inputs.TRIPS), inputs.path(data_dir, inputs.ZONE_LIST)
    return build.build_warehouse(Warehouse.temporary(spark), *paths)


def ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the monthly file and return the staging table."""
    warehouse = Warehouse.temporary(spark)
    staging.ingest_file(warehouse, inputs.path(data_dir, inputs.TRIPS))
    return warehouse[TRIP_RAW].read().select(*schemas.TRIP)


def ingest_run_log(
    spark: SparkSession, data_dir: str, dataset: str = MONTHLY_DATASET
) -> DataFrame:
    """Import the existing run log, ingest the monthly file and return the updated log."""
    warehouse = Warehouse.temporary(spark)
    run_log = RunLog(warehouse)
    run_log.adopt(inputs.read_run_log(spark, data_dir))
    staging.ingest_file(warehouse, inputs.path(data_dir, inputs.TRIPS), dataset)
    return run_log.read().select(*schemas.RUN_LOG)


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash and restart during ingestion, and show that each delivery is staged exactly once.

    The first delivery completes. The second has its rows written but its run left open, so a naive
    restart would duplicate them.
    """
    warehouse = Warehouse.temporary(spark)
    deliveries_df = inputs.read_deliveries(spark, data_dir)
    loader = DeliveryLoader(warehouse, deliveries_df)
    batches = loader.batches(1)
    if completed_batch := next(batches, None):
        loader.load(completed_batch)
    if interrupted_batch := next(batches, None):
        RunLog(warehouse).open([delivery.new_run() for delivery in interrupted_batch])
        loader.write(interrupted_batch)

    restarted_loader = DeliveryLoader(warehouse, deliveries_df)
    restarted_loader.run()
    return restarted_loader.status()


def backfill_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a legacy-schema file alongside the current file and return the staging table."""
    warehouse = Warehouse.temporary(spark)
    staging.ingest_file(
        warehouse,
        inputs.path(data_dir, inputs.ARCHIVE),
        inputs.ARCHIVE,
        layout=schemas.LEGACY_TRIP,
    )
    staging.ingest_file(warehouse, inputs.path(data_dir, inputs.TRIPS), inputs.TRIPS)
    return (
        warehouse[TRIP_RAW].read().selectExpr("dataset AS source_table", *schemas.TRIP)
    )


def dedupe_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staging table and return each row with its occurrence count."""
    warehouse = Warehouse.temporary(spark)
    staging.ingest_file(warehouse, inputs.path(data_dir, inputs.TRIPS))
    StagedLoads(warehouse).fold_repeats()
    return warehouse[TRIP_RAW].read().select(*schemas.TRIP, "copies")


def replace_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries, overwriting earlier versions of redelivered files, and return the staging table."""
    warehouse = Warehouse.temporary(spark)
    DeliveryLoader(
        warehouse, inputs.read_deliveries(spark, data_dir), replace_earlier=True
    ).run()
    return warehouse[TRIP_RAW].read().select("delivery_id", "dataset", *schemas.TRIP)


def gate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine truncated or low-quality files, and return each delivery's audit result and row destinations."""
    loader = AuditedDeliveryLoader(
        Warehouse.temporary(spark), inputs.read_deliveries(spark, data_dir)
    )
    loader.run()
    return loader.status()


def compact_staging(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return per-delivery row counts and the staging file count, before and after small-file compaction."""
    warehouse = Warehouse.temporary(spark)
    loader = DeliveryLoader(warehouse, inputs.read_deliveries(spark, data_dir))
    loader.run()

    def get_staging_stats(suffix: str) -> DataFrame:
        file_count = len(warehouse[TRIP_RAW].read().inputFiles())
        return loader.status().selectExpr(
            *DELIVERY_KEY,
            f"staged_rows AS rows_{suffix}",
            f"{file_count}L AS files_{suffix}",
        )

    before_df = get_staging_stats("before")
    StagedLoads(warehouse).merge_small_files(target_bytes)
    comparison_df = before_df.join(get_staging_stats("after"), DELIVERY_KEY)
    return comparison_df.select(
        *DELIVERY_KEY, "rows_before", "rows_after", "files_before", "files_after"
    )


def upsert_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into the monthly trips and return one current row per trip."""
    warehouse = Warehouse.temporary(spark)
    current_trips.merge_trips(warehouse, inputs.trips(spark, data_dir))
    current_trips.merge_trips(warehouse, inputs.read_deliveries(spark, data_dir))
    return warehouse[current_trips.TRIP_CURRENT].read()


def build_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the modeled table: clean trips with exact decimals, boolean flags and gapless IDs."""
    warehouse = Warehouse.temporary(spark)
    modeled.build_modeled(
        warehouse, rules.apply_ingest_rules(inputs.trips(spark, data_dir))
    )
    return warehouse[TRIP_CLEAN].read()


def reproducible_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip natural keys with gapless IDs in pickup order, stable across rebuilds."""
    return modeled.with_reproducible_ids(
        inputs.trips(spark, data_dir).select(*schemas.TRIP_NATURAL_KEY)
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return the validated fact table."""
    return build_temp_warehouse(spark, data_dir)[FACT_TRIP].read()


def incremental_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact table trip counts per pickup date, before and after incrementally loading the deliveries."""
    warehouse = build_temp_warehouse(spark, data_dir)
    is_old = (F.col("trip_id") <= modeled.get_last_trip_id(warehouse)).alias("is_old")
    build.load_new_deliveries(warehouse, inputs.read_deliveries(spark, data_dir))
    return (
        count_ids_by_block(warehouse[FACT_TRIP].read(), "trip_id", "date_id", is_old)
        .groupBy("date_id")
        .agg(
            F.expr("sum(if(is_old, row_count, 0)) AS trips_before"),
            F.expr("sum(if(is_old, 0, row_count)) AS trips_added"),
            F.sum("row_count").alias("trips_after"),
            F.sum("distinct_ids").alias("distinct_trip_ids"),
        )
    )


def retract_replaced_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file's first delivery, apply its corrections and return fact table trip counts per pickup date."""
    warehouse = build_temp_warehouse(spark, data_dir)
    deliveries_df = inputs.read_deliveries(spark, data_dir)
    first_deliveries_df = materialize(
        deliveries_df.groupBy("dataset").agg(F.min("delivery_id").alias("delivery_id"))
    )
    build.load_new_deliveries(
        warehouse,
        deliveries_df.join(
            first_deliveries_df, first_deliveries_df.columns, "left_semi"
        ),
    )
    build.load_new_deliveries(warehouse, deliveries_df, retract=True)
    grouped_by_date = count_ids_by_block(
        warehouse[FACT_TRIP].read(), "trip_id", "date_id"
    ).groupBy("date_id")
    return grouped_by_date.agg(
        F.sum("row_count").alias("trips"),
        F.sum("distinct_ids").alias("distinct_trip_ids"),
    )


def expire_old_trips(
    spark: SparkSession, data_dir: str, keep_from: date = date(2026, 1, 1)
) -> DataFrame:
    """Load two monthly files, archive expired trips and return trip counts and revenue per storage tier and date."""
    trips = inputs.trips(spark, data_dir).unionByName(
        inputs.read_archive(spark, data_dir), allowMissingColumns=True
    )
    warehouse = build_temp_warehouse(spark, data_dir, trips)
    archive_expired_trips(warehouse, keep_from)
    live_df = warehouse[FACT_TRIP].read()
    cold_df = warehouse[FACT_TRIP_COLD].read()
    all_tiers_df = live_df.withColumn("tier", F.lit("live")).union(
        cold_df.withColumn("tier", F.lit("cold"))
    )
    pickup_date = F.col("pickup_datetime").cast("date").alias("full_date")
    block_stats_df = count_ids_by_block(
        all_tiers_df, "trip_id", "tier", pickup_date, revenue=F.sum("total_fare")
    )
    return block_stats_df.groupBy("tier", "full_date").agg(
        F.sum("row_count").alias("total_trips"),
        F.sum("distinct_ids").alias("distinct_trip_ids"),
        F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"),
    )


def readmit_orphan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new zone file into the dimension, then load and return the orphan trips that now resolve."""
    warehouse = build_temp_warehouse(spark, data_dir)
    dimensions.merge_zone_file(warehouse, inputs.zone_file_lines(spark, data_dir))
    return star.reprocess_orphans(warehouse).select(*FACT_SUMMARY_COLUMNS)


def star_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the zone dimension from the new zone file and count violations per star schema constraint."""
    warehouse = build_temp_warehouse(spark, data_dir)
    dimensions.load_zone_file(warehouse, inputs.zone_file_lines(spark, data_dir))
    return star.audit_star(warehouse)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the date dimension, built from the pickup dates of clean trips."""
    dates_df = dimensions.build_date_dimension(
        rules.filter_clean_trips(inputs.trips(spark, data_dir))
    )
    return overwrite_dimension(Warehouse.temporary(spark), DIM_DATE, dates_df)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hour dimension and return it with the monthly file's pickup count per hour."""
    hours_df = overwrite_dimension(
        Warehouse.temporary(spark), DIM_TIME, dimensions.build_hour_dimension(spark)
    )
    pickup_counts_df = (
        inputs.trips(spark, data_dir)
        .groupBy(F.expr(time_id("pickup_datetime")).alias("time_id"))
        .count()
    )
    return hours_df.join(pickup_counts_df, "time_id", "left").selectExpr(
        *DIM_TIME.columns, "coalesce(count, 0) AS pickups"
    )


def dim_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the provider dimension, with an ID and name for each license in the clean trips."""
    providers_df = dimensions.build_provider_dimension(
        rules.filter_clean_trips(inputs.trips(spark, data_dir))
    )
    return overwrite_dimension(Warehouse.temporary(spark), DIM_PROVIDER, providers_df)


def dim_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the zone dimension, built from the current zone lookup."""
    return overwrite_dimension(
        Warehouse.temporary(spark), DIM_ZONE, zones(spark, data_dir)
    )


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the zone dimension, parsed from the lines of the zone CSV file."""
    warehouse = Warehouse.temporary(spark)
    dimensions.load_zone_file(warehouse, inputs.zone_file_lines(spark, data_dir))
    return warehouse[DIM_ZONE].read()


def upsert_dim_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new zone file into the dimension and return the merge outcome for each zone."""
    warehouse = Warehouse.temporary(spark)
    overwrite_dimension(warehouse, DIM_ZONE, zones(spark, data_dir))
    return dimensions.merge_zone_file(
        warehouse, inputs.zone_file_lines(spark, data_dir)
    )


def zone_history_report(
    spark: SparkSession, data_dir: str, new_from: date = date(2026, 1, 20)
) -> DataFrame:
    """Count trips per date and pickup zone, using the zone name and borough in effect on that date."""
    warehouse = Warehouse.temporary(spark)
    new_snapshot_df, _ = dimensions.read_zone_file(
        warehouse, inputs.zone_file_lines(spark, data_dir)
    )
    apply_zone_snapshot(warehouse, zones(spark, data_dir), None)
    apply_zone_snapshot(warehouse, new_snapshot_df, new_from)
    return pickups_by_zone_version(
        inputs.trips(spark, data_dir), warehouse[ZONE_HISTORY].read()
    )


def upsert_dim_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert newly delivered licenses and return the provider dimension with each new provider's first delivery ID."""
    warehouse = Warehouse.temporary(spark)
    existing_df = dimensions.build_provider_dimension(
        rules.filter_clean_trips(inputs.trips(spark, data_dir))
    )
    overwrite_dimension(warehouse, DIM_PROVIDER, existing_df)
    inserted_df = dimensions.insert_missing_providers(
        warehouse,
        rules.filter_clean_trips(inputs.read_deliveries(spark, data_dir)),
        "delivery_id",
    )
    first_deliveries_df = inserted_df.selectExpr(
        "CAST(provider_id AS INT) AS provider_id", "first_arrival AS first_delivery_id"
    )
    return (
        warehouse[DIM_PROVIDER].read().join(first_deliveries_df, "provider_id", "left")
    )


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the monthly file and all deliveries to the daily summary and return it."""
    warehouse = Warehouse.temporary(spark)
    zones_df = zones(spark, data_dir)
    summary.apply_monthly_file(warehouse, inputs.trips(spark, data_dir), zones_df)
    summary.apply_deliveries(
        warehouse, inputs.read_deliveries(spark, data_dir), zones_df
    )
    return warehouse[summary.DAILY_SUMMARY].read()
