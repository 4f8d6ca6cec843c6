"""Shared fixtures for the Spark session and the input data directories."""

import os
from pathlib import Path

import pytest

from hailhouse.session import get_spark
from hailhouse.warehouse import Warehouse
from hailhouse.warehouse.dimensions import build_zone_dimension
from tests import samples


def get_input_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # On small inputs, zeroing memory, listing directories and repeated codegen would dominate the runtime.
        "spark.buffer.pageSize": "1m",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.codegen.cache.maxEntries": "3000",
    }
    # Retry failed tasks, as a cluster would.
    session = get_spark("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that sets a Spark config option for the duration of the test."""
    overridden_keys = set()

    def set_conf(key, value):
        overridden_keys.add(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def dim_zone(spark):
    return build_zone_dimension(samples.make_zone_lookup_df(spark))


@pytest.fixture(scope="session")
def city_dir():
    """Input directory with one month of realistic trips."""
    return get_input_dir("sf0.01")


@pytest.fixture(scope="session")
def small_city_dir():
    return get_input_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Input directory with edge-case tables, in which duplicates of one trip make up a third of the rows."""
    return samples.write_input_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Input directory with zones but no trips or ETL runs."""
    return samples.write_input_tables(tmp_path_factory.mktemp("empty"))
