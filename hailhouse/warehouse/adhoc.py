"""Build tables on demand from an input directory, for queries that have no persistent warehouse."""

from pyspark.sql import DataFrame, SparkSession

from hailhouse.sources import inputs
from hailhouse.sources.table import TableSpec
from hailhouse.warehouse import dimensions, modeled, rules, star
from hailhouse.warehouse.store import Warehouse
from hailhouse.warehouse.tables import FACT_TRIP


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone dimension from the zone list in ``data_dir`` without persisting it."""
    return dimensions.build_zone_dimension(inputs.read_zone_list(spark, data_dir))


def build_temp_warehouse(
    spark: SparkSession,
    data_dir: str,
    trips: DataFrame | None = None,
    fact_spec: TableSpec = FACT_TRIP,
) -> Warehouse:
    """Build a temporary warehouse (modeled table and star schema) from ``trips`` or the directory's monthly file."""
    warehouse = Warehouse.temporary(spark)
    modeled.build_modeled(
        warehouse,
        rules.apply_ingest_rules(
            inputs.trips(spark, data_dir) if trips is None else trips
        ),
    )
    star.build_star(warehouse, inputs.read_zone_list(spark, data_dir), fact_spec)
    return warehouse
