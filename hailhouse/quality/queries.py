"""Data quality queries that run against an input directory."""

from pyspark.sql import DataFrame, SparkSession

from hailhouse.quality import checks, deliveries, drift, outliers, rejects, runs, times
from hailhouse.quality.zones import compute_zone_change_impact
from hailhouse.sources import inputs
from hailhouse.sources.parquet import read_with_inferred_schema
from hailhouse.sources.zone_csv import parse_zone_lines
from hailhouse.warehouse import Warehouse
from hailhouse.warehouse.adhoc import zones
from hailhouse.warehouse.dimensions import build_zone_dimension


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the trip file: row count, column types and missing values per column."""
    return checks.profile_columns(
        read_with_inferred_schema(spark, inputs.path(data_dir, inputs.TRIPS))
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the required columns per delivery."""
    return checks.count_missing_required(inputs.read_deliveries(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of length, range and allowed-value constraints in the trip file and zone list."""
    trip_violations = checks.count_domain_violations(
        inputs.trips(spark, data_dir), inputs.TRIPS, checks.TRIP_DOMAINS
    )
    zone_violations = checks.count_domain_violations(
        inputs.read_zone_list(spark, data_dir), inputs.ZONE_LIST, checks.ZONE_DOMAINS
    )
    return trip_violations.union(zone_violations)


def check_unique_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips, including both exact duplicates and conflicting versions."""
    return checks.find_duplicate_trips(inputs.trips(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the unknown zones and missing licenses that exclude clean trips from the fact table."""
    return checks.find_unresolved_keys(
        inputs.trips(spark, data_dir), zones(spark, data_dir)
    )


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows rejected by each rule between the trip file and the fact table."""
    return rejects.count_rejects(inputs.trips(spark, data_dir), zones(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts and fares across the raw, staging, modeled and fact layers."""
    return rejects.reconcile_layers(
        inputs.trips(spark, data_dir), zones(spark, data_dir)
    )


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid trips and return the stored rows with every rule they fail."""
    warehouse = Warehouse.temporary(spark)
    rejects.quarantine_invalid_trips(
        warehouse, inputs.trips(spark, data_dir), zones(spark, data_dir)
    )
    return warehouse[rejects.TRIP_QUARANTINE].read()


def restore_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined trips for replay by imputing a missing pickup, dropoff or duration."""
    return times.impute_missing_times(
        inputs.trips(spark, data_dir), zones(spark, data_dir)
    )


def meter_clock_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips whose metered duration does not match their timestamps, per provider and day."""
    return times.count_duration_mismatches(inputs.trips(spark, data_dir))


def last_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts and status of the latest run."""
    return runs.get_latest_run(inputs.read_run_log(spark, data_dir))


def run_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the run log for files that were never loaded, loaded repeatedly or partially loaded."""
    return runs.audit_runs(inputs.read_run_log(spark, data_dir))


def pending_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivery as loaded, interrupted or waiting based on the run log."""
    return runs.get_delivery_statuses(
        inputs.read_deliveries(spark, data_dir), inputs.read_run_log(spark, data_dir)
    )


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes in each redelivery of a file."""
    return deliveries.diff_redeliveries(inputs.read_deliveries(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving trips per delivery: their delay and the number of past dates affected."""
    return deliveries.summarize_late_arrivals(inputs.read_deliveries(spark, data_dir))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trip and route counts per delivered file and overall."""
    return deliveries.estimate_distinct_counts(inputs.read_deliveries(spark, data_dir))


def unrealistic_speed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that the efficiency view counts as having unrealistic speeds."""
    return outliers.find_speed_outliers(
        inputs.trips(spark, data_dir), zones(spark, data_dir)
    )


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fares that are outliers for their provider and distance."""
    return outliers.find_fare_outliers(inputs.trips(spark, data_dir))


def sales_tax_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose sales tax is inconsistent with their fare at the month's typical rate."""
    return outliers.find_sales_tax_outliers(inputs.trips(spark, data_dir))


def zone_edition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the zones that the new zone file adds, updates or removes, with affected trip counts."""
    new_zones, _ = parse_zone_lines(inputs.zone_file_lines(spark, data_dir))
    return compute_zone_change_impact(
        inputs.trips(spark, data_dir),
        zones(spark, data_dir),
        build_zone_dimension(new_zones),
    )


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in distance, duration, fare and pay between the archived and current trip files."""
    return drift.compute_psi(
        inputs.read_archive(spark, data_dir), inputs.trips(spark, data_dir)
    )
