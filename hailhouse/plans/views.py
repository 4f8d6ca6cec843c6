"""The nine reporting views.

Each view is a Spark SQL template in the ``sql`` directory that uses the placeholders ``{trips}``,
``{dim_time}``, ``{dim_zone}`` and ``{join_dim_date}``. It can be published to the catalog or run on
DataFrames. Every view aggregates trips by their integer keys first, then joins the dimensions to the
small result. Individual trip rows are never shuffled, so data skew adds no cost, even when one day
or zone has a third of all trips.
"""

from dataclasses import dataclass
from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from hailhouse.sources import catalog
from hailhouse.warehouse import dimensions, measures
from hailhouse.warehouse.store import Warehouse
from hailhouse.warehouse.tables import (
    DIM_DATE,
    DIM_TIME,
    DIM_ZONE,
    FACT_TRIP,
    STAR_TABLES,
)

NAMESPACE = FACT_TRIP.layer

VIEWS = {
    file.name.removesuffix(".sql"): file.read_text()
    for file in sorted((resources.files(__package__) / "sql").iterdir(), key=str)
    if file.name.endswith(".sql")
}

_DIMENSIONS = (DIM_DATE, DIM_TIME, DIM_ZONE)

_JOIN_DIM_DATE_SQL = "JOIN {dim_date} USING (date_id)"
_DATE_COLUMN_EXPRS = dimensions.date_columns(
    "make_date(floor(date_id / 10000), pmod(date_id, 10000) div 100, pmod(date_id, 100))"
)
_JOIN_DERIVED_DATES_SQL = f"JOIN LATERAL (SELECT {', '.join(f'{_DATE_COLUMN_EXPRS[name]} AS {name}' for name in _DATE_COLUMN_EXPRS if name != 'date_id')})"


@dataclass(frozen=True)
class Star:
    """The star schema that the views query: trip facts with fixed-point measures, and the dimensions."""

    trips: DataFrame
    dim_date: DataFrame | None
    dim_time: DataFrame
    dim_zone: DataFrame

    @classmethod
    def stored(cls, warehouse: Warehouse, fact_df: DataFrame | None = None) -> "Star":
        """Read the star schema from the warehouse, optionally using ``fact_df`` in place of its fact table."""
        if fact_df is None:
            fact_df = warehouse[FACT_TRIP].read()
        return cls(
            fact_df.selectExpr("*", *measures.DECIMAL_TO_FIXED_POINT_EXPRS),
            *(warehouse[spec].read() for spec in _DIMENSIONS),
        )

    @classmethod
    def unstored(cls, trips_df: DataFrame, dim_zone: DataFrame) -> "Star":
        """Build a logical star schema over raw trips, to query a file without loading it into the warehouse.

        Building a date dimension would need a second scan, so date attributes are derived after aggregation.
        """
        dim_time = dimensions.build_hour_dimension(trips_df.sparkSession)
        return cls(
            measures.derive_fact_trips(trips_df, dim_zone), None, dim_time, dim_zone
        )

    def view(self, name: str) -> DataFrame:
        return self.sql(VIEWS[name])

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL template that uses the same placeholders as the views."""
        date_join_sql = (
            _JOIN_DERIVED_DATES_SQL if self.dim_date is None else _JOIN_DIM_DATE_SQL
        )
        return self.trips.sparkSession.sql(
            statement.replace("{join_dim_date}", date_join_sql), **vars(self)
        )


def publish_views(warehouse: Warehouse) -> None:
    """Create or replace the views in the catalog. They reflect all subsequent writes to the star schema."""
    for spec in STAR_TABLES:
        catalog.register(warehouse[spec])
    substitutions = {spec.name: spec.full_name for spec in _DIMENSIONS}
    substitutions["join_dim_date"] = _JOIN_DIM_DATE_SQL.format(**substitutions)
    substitutions["trips"] = (
        f"(SELECT *, {', '.join(measures.DECIMAL_TO_FIXED_POINT_EXPRS)} FROM {FACT_TRIP.full_name})"
    )
    for name, statement in VIEWS.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {NAMESPACE}.{name} AS {statement.format(**substitutions)}"
        )


def smoke_test_views(spark: SparkSession) -> DataFrame:
    """Query each view by name and count its rows. The checksum forces Spark to evaluate every column."""
    count_dfs = (
        spark.sql(
            f"SELECT '{name}' AS view_name, count(*) AS row_count, bit_xor(xxhash64(*)) AS checksum "
            f"FROM {NAMESPACE}.{name}"
        )
        for name in VIEWS
    )
    return reduce(DataFrame.union, count_dfs)
