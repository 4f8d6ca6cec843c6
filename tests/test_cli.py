"""End-to-end CLI tests, from file ingestion to views."""

import pytest

from hailhouse import cli
from hailhouse.directory import QUERIES
from hailhouse.streaming.totals import LIVE_REVENUE
from hailhouse.warehouse.tables import TRIP_RAW
from tests import samples
from tests.comparing import assert_same_rows
from tests.samples import make_delivery_rows, make_trip


@pytest.fixture
def run(warehouse, capsys):
    """Return a function that runs a command on the test warehouse, checks its exit status and returns its output."""

    def run_command(command, *args, status=0):
        assert (
            cli.main([command, "--warehouse", warehouse.root, *map(str, args)])
            == status
        )
        return "".join(capsys.readouterr())

    return run_command


@pytest.fixture
def data(tmp_path):
    records = [
        make_trip(),
        make_trip(),
        make_trip(pulocationid=7),
        make_trip(pulocationid=8),
        make_trip(trip_time=-1),
    ]
    data_dir = samples.write_input_tables(
        tmp_path / "in",
        records,
        make_delivery_rows(1, "a", [make_trip(tips=2.0)]),
        [make_trip()],
    )
    (tmp_path / "in" / "zones.csv").write_text("\n".join(samples.ZONE_CSV_LINES))
    return data_dir


def test_warehouse_layers_run_individually(run, data):
    assert "5 rows read, 4 loaded, 1 rejected" in run(
        "ingest", f"{data}/trip_records.parquet"
    )
    run("ingest", f"{data}/trip_archive.parquet", "--older-layout")
    run("stream", f"{data}/trip_deliveries.parquet", "--tagged", "--once")
    assert "1 rows removed" in run("dedupe")
    run("zones", f"{data}/zones.csv")
    run("clean")
    run("star")
    status_output = run("status").replace(" ", "")
    assert "|SUCCESS|" in status_output
    assert "|fact_trip|4|" in status_output


def test_overwritten_file_is_reingested_and_audit_requires_rebuild(
    run, warehouse, data, tmp_path
):
    run("zones", f"{data}/zones.csv")
    for tips in (1.0, 2.0):
        samples.write_parquet(
            tmp_path / "landing" / "monday.parquet", [make_trip(tips=tips)]
        )
        run("deliveries", tmp_path / "landing")
    assert_same_rows(
        warehouse[TRIP_RAW].read().select("dataset", "tips"), [("monday.parquet", 2.0)]
    )
    assert "don't add up on 1 dates" in run("audit", status=1)


def test_revenue_stream_reads_untagged_files_and_stored_zones(run, warehouse, data):
    command = (
        "stream",
        f"{data}/trip_records.parquet",
        "--job",
        "daily_revenue",
        "--once",
    )
    assert "no zones" in run(*command, status=1)
    run("zones", f"{data}/zone_lookup.parquet")
    run(*command)
    assert_same_rows(
        warehouse[LIVE_REVENUE].read().select("total_trips", "total_revenue"), [(3, 36)]
    )


def test_auxiliary_job_tables_are_queryable_by_name(run, data):
    monthly_path = f"{data}/trip_records.parquet"
    landing_path = f"{data}/trip_deliveries.parquet"
    run("zones", f"{data}/zone_lookup.parquet")
    assert "'matched': 1" in run(
        "merge", landing_path, "--tagged", "--monthly", monthly_path
    )
    run("summarize", landing_path, "--tagged", "--monthly", monthly_path)
    run("quarantine", monthly_path)
    assert "cut_short" in run("gate", landing_path, "--tagged")
    run("edition", f"{data}/zones.csv", "--first-day", "2026-01-20")
    run("forecast", monthly_path, "--first-day", "2026-01-12")
    counts_sql = """
        SELECT (SELECT count(*) FROM staging.trip_current), (SELECT sum(total_trips) FROM analytics.daily_summary),
            (SELECT count(*) FROM staging.trip_quarantine), (SELECT count(*) FROM analytics.demand_forecast)"""
    assert "|3|4|2|1344|" in run("sql", counts_sql).replace(" ", "")


def test_trained_model_scores_file(run, data):
    model_args = "--model", "trip_time_model", f"{data}/trip_records.parquet"
    assert "no trip_time_model" in run("score", *model_args, status=1)
    run("train", *model_args, "--cutoff", "2026-02-01")
    assert "predicted_seconds" in run("score", *model_args)


def test_missing_inputs_print_error_and_exit_nonzero(run, tmp_path):
    assert "no Parquet data" in run("ingest", tmp_path / "absent.parquet", status=1)
    assert "no zone file" in run("zones", tmp_path / "absent.csv", status=1)
    assert "no modeled table" in run("star", status=1)


def test_lists_and_runs_registered_queries(spark, data, capsys):
    assert cli.main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert cli.main(["query", "daily_demand", "--data", data]) == 0
    assert "2026-01-05|Monday" in capsys.readouterr().out


def test_profiles_file_with_arbitrary_schema(spark, data, capsys):
    assert cli.main(["profile", f"{data}/zone_lookup.parquet"]) == 0
    assert "|zone_name|string|8|1|0|" in capsys.readouterr().out.replace(" ", "")
