"""Test physical plan properties that matter at scale but are not apparent from results on small data."""

import re

import pytest

from hailhouse.directory import QUERIES
from hailhouse.session import limit_codegen_method_size
from hailhouse.sources.filesystem import FileSystem
from hailhouse.sources.scratch import ScratchTable, checkpoint, materialize

VIEW_QUERIES = [
    "daily_demand",
    "five_busiest_days",
    "peak_hours",
    "service_responsiveness",
    "trip_efficiency",
    "revenue_components",
    "top_dropoff_zones",
    "location_hotspots",
]
AGGREGATE_QUERIES = [
    *VIEW_QUERIES,
    "accessible_service_gap",
    "check_domains",
    "check_foreign_keys",
    "demand_spikes",
    "demand_trend",
    "dispatch_base_scorecard",
    "layer_reconciliation",
    "peak_concurrent_trips",
    "provider_daily_share",
    "reject_report",
    "revenue_rollup",
    "route_matrix",
    "source_profile",
    "top_routes_per_zone",
    "zone_hourly_flow",
    "zone_wait_percentiles",
    "zone_year_over_year",
]
TRIP_LEVEL_QUERIES = [
    "restore_trip_times",
    "sales_tax_audit",
    "trip_anomaly_scores",
    "unrealistic_speed_trips",
]


@pytest.fixture
def explain(spark, city_dir, configure, capsys, monkeypatch):
    """Provide a function that returns a query's complete physical plan as text."""
    monkeypatch.setattr("hailhouse.reports.places.materialize", lambda df: df)
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.maxMetadataStringLength", "5000")

    def get_physical_plan(query_name, mode="simple"):
        QUERIES[query_name](spark, city_dir).explain(mode)
        return capsys.readouterr().out

    return get_physical_plan


def get_operator_path_to_root(plan_lines: list[str], line_index: int) -> list[str]:
    """Return the operator at the given plan line, followed by its ancestors up to the root."""
    operators, depth = [], len(plan_lines[line_index])
    for line in reversed(plan_lines[1 : line_index + 1]):
        indent, name = re.match(r"([ :+-]*)(?:\*\(\d+\) )?(\w+)", line).groups()
        if len(indent) < depth:
            operators.append(name)
            depth = len(indent)
    return operators


def test_price_index_does_not_rescan_trip_records(explain):
    assert "trip_records" not in explain("hourly_price_index")


def test_join_keys_are_not_recomputed_in_filters(explain):
    filters = [
        line for line in explain("peak_hours").splitlines() if ") Filter " in line
    ]
    assert filters
    assert not any(re.search(r"year\(|hour\(", line) for line in filters)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    assert checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_job_can_remove_only_its_own_scratch_files(spark, tmp_path):
    scratch_table = ScratchTable(
        spark.range(4).selectExpr("id", "id % 2 AS part"), "part"
    )
    fs = FileSystem(spark, "/")
    scratch_table.discard("0")
    assert {
        file.split("/")[-2]
        for file in scratch_table.rows.inputFiles()
        if fs.is_file(file)
    } == {"part=1"}
    temp_dir = fs.create_temporary_folder(str(tmp_path), "own")
    for path in (str(tmp_path), f"{temp_dir}/.."):
        with pytest.raises(ValueError, match="not in a temporary folder"):
            fs.remove_temporary(path)


def test_codegen_limit_restores_session_config_on_exit(spark):
    session = spark.newSession()
    config_key = "spark.sql.codegen.hugeMethodLimit"
    session.conf.unset(config_key)
    with limit_codegen_method_size(session):
        assert session.conf.get(config_key) == "8000"
    assert session.conf.get(config_key, None) is None
