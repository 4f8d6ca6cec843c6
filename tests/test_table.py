"""Test that table writes are atomic and the catalog stays in sync."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest

from hailhouse.operators.constraints import ConstraintError
from hailhouse.sources import catalog
from hailhouse.sources.frames import create_local_df
from hailhouse.sources.table import Partitioning, TableSpec
from tests.comparing import assert_same_rows
from tests.faults import SimulatedCrash, killed_before_commit

UNPARTITIONED_SPEC = TableSpec(
    "scratchpad",
    "plain",
    {"id": "bigint", "label": "string"},
    key=("id",),
    required=("label",),
)
PARTITIONED_SPEC = replace(
    UNPARTITIONED_SPEC,
    name="by_tens",
    partitioning=Partitioning("ten", "bigint", "id div 10"),
    sort_by=("id",),
)


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_df(spark, records, UNPARTITIONED_SPEC.columns)


def test_unwritten_table_reads_as_empty_with_declared_schema(warehouse):
    table = warehouse[PARTITIONED_SPEC]
    assert not table.exists()
    assert table.read().isEmpty()
    assert table.read().dtypes == list(PARTITIONED_SPEC.columns.items())


def test_table_can_be_overwritten_from_its_own_data(warehouse, rows):
    table = warehouse[UNPARTITIONED_SPEC]
    table.replace(rows((1, "a"), (2, "b")))
    table.replace(table.read().where("id = 2"))
    assert_same_rows(table.read(), [(2, "b")])


def test_crash_before_commit_leaves_rows_and_metadata_unchanged(warehouse, rows):
    table = warehouse[PARTITIONED_SPEC]
    table.replace(rows((1, "a")), {"step": 1})
    with pytest.raises(SimulatedCrash), killed_before_commit(PARTITIONED_SPEC):
        table.append(rows((2, "b")), {"step": 2})
    assert_same_rows(table.read(), [(1, "a")])
    assert table.notes() == {"step": 1}
    assert len(table.unused_paths()) == 1


def test_constraint_violation_prevents_commit(warehouse, rows):
    table = warehouse[UNPARTITIONED_SPEC]
    check_constraints = warehouse.constraints(UNPARTITIONED_SPEC)
    table.replace(rows((1, "a")), check=check_constraints)
    with pytest.raises(
        ConstraintError, match=r"not_null \(label\): 1 rows; unique \(id\): 1 rows"
    ):
        table.replace(rows((2, "b"), (2, None)), check=check_constraints)
    assert_same_rows(table.read(), [(1, "a")])


def test_concurrent_writer_that_commits_second_fails(warehouse, rows):
    table = warehouse[UNPARTITIONED_SPEC]
    with pytest.raises(FileExistsError):
        table.replace(
            rows((1, "slow")), check=lambda _: table.replace(rows((1, "quick")))
        )
    assert_same_rows(table.read(), [(1, "quick")])


def test_upsert_rewrites_only_affected_partitions(warehouse, rows):
    table = warehouse[PARTITIONED_SPEC]
    table.replace(rows((1, "a"), (2, "b"), (11, "c"), (21, "d")))
    unaffected_files = table.read([1]).inputFiles()
    table.upsert(rows((2, "new"), (21, None), (35, "e")), keep_if="label IS NOT NULL")
    assert_same_rows(table.read(), [(1, "a"), (2, "new"), (11, "c"), (35, "e")])
    assert table.read([1]).inputFiles() == unaffected_files
    assert table.partitions() == {"0", "1", "3"}


def test_compaction_merges_appended_files_and_preserves_rows_and_metadata(
    warehouse, rows
):
    table = warehouse[PARTITIONED_SPEC]
    table.append(rows((1, "a"), (11, "b")), {"step": 1})
    table.append(rows((2, "c")))
    assert table.compact() == 1
    assert len(table.read().inputFiles()) == 2
    assert_same_rows(table.read(), [(1, "a"), (2, "c"), (11, "b")])
    assert table.notes() == {"step": 1}
    assert table.compact() == 0


def test_compaction_writes_one_file_per_small_file_group(warehouse, rows):
    table = warehouse[replace(UNPARTITIONED_SPEC, appendable=True)]
    for i in range(6):
        table.append(rows((i, "a")).coalesce(1))
    max_file_bytes = max(
        Path(urlparse(uri).path).stat().st_size for uri in table.read().inputFiles()
    )
    table.merge_folders(table.small_file_merge(target_bytes=2 * max_file_bytes))
    assert len(table.read().inputFiles()) == 3
    assert_same_rows(table.read().select("id"), zip(range(6)))


def test_compaction_splits_small_files_when_it_reduces_file_count(
    warehouse, rows, monkeypatch
):
    table = warehouse[replace(UNPARTITIONED_SPEC, appendable=True)]
    for i in range(5):
        table.append(rows((2 * i, "a"), (2 * i + 1, "a")).coalesce(1))
    max_file_bytes = max(
        Path(urlparse(uri).path).stat().st_size for uri in table.read().inputFiles()
    )
    monkeypatch.setattr(
        "hailhouse.sources.table.TARGET_FILE_BYTES", int(2.6 * max_file_bytes)
    )
    table.compact()
    assert len(table.read().inputFiles()) == 2
    assert_same_rows(table.read().select("id"), zip(range(10)))


@pytest.mark.parametrize(
    "spec", [UNPARTITIONED_SPEC, PARTITIONED_SPEC], ids=lambda spec: spec.name
)
def test_sql_reads_only_committed_data(spark, warehouse, rows, spec):
    table = warehouse[spec]
    with pytest.raises(SimulatedCrash), killed_before_commit(spec):
        table.replace(rows((9, "lost")))
    catalog.register(table)
    assert spark.table(spec.full_name).isEmpty()
    table.replace(rows((1, "a"), (11, "b")))
    table.replace(rows((12, "c")))
    assert_same_rows(spark.sql(f"SELECT id, label FROM {spec.full_name}"), [(12, "c")])


def test_sql_reads_previous_version_after_crash_during_catalog_update(
    spark, warehouse, rows
):
    table = warehouse[PARTITIONED_SPEC]
    table.replace(rows((1, "old")))
    catalog.register(table)
    with pytest.raises(SimulatedCrash), patch.object(
        catalog, "_switch_view", side_effect=SimulatedCrash
    ):
        table.replace(rows((2, "new")))
    assert_same_rows(spark.table(PARTITIONED_SPEC.full_name), [(1, "old", 0)])
    table.append(rows((13, "newer")))
    assert_same_rows(
        spark.table(PARTITIONED_SPEC.full_name), [(2, "new", 0), (13, "newer", 1)]
    )


def test_latest_version_is_found_across_pages(warehouse, monkeypatch):
    monkeypatch.setattr("hailhouse.sources.table._VERSIONS_PER_PAGE", 3)
    for step in range(8):
        warehouse[UNPARTITIONED_SPEC].add_notes({"step": step})
        assert warehouse[UNPARTITIONED_SPEC].notes() == {"step": step}


def test_register_refuses_to_overwrite_unrelated_catalog_table(
    spark, warehouse, tmp_path
):
    spec = replace(UNPARTITIONED_SPEC, layer="default", name="taken")
    spark.sql(
        f"CREATE TABLE {spec.full_name} (id INT) USING parquet LOCATION '{tmp_path / 'other'}'"
    )
    with pytest.raises(ValueError, match="unrelated"):
        catalog.register(warehouse[spec])


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = warehouse[PARTITIONED_SPEC]
    table.replace(
        spark.range(0, 800, numPartitions=8).selectExpr(
            "if(id = 0, 10, 1) AS id", "'a' AS label"
        )
    )
    assert len(table.read([0]).inputFiles()) > 4
    assert len(table.read([1]).inputFiles()) == 1
