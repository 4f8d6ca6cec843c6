"""Ingest trip files into the staging table."""

import posixpath

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hailhouse import schemas
from hailhouse.sources.frames import create_local_df
from hailhouse.sources.parquet import read_trip_file
from hailhouse.warehouse import rules
from hailhouse.warehouse.loads import StagedLoads
from hailhouse.warehouse.run_log import LoadCounts, Run, RunLog
from hailhouse.warehouse.store import Warehouse
from hailhouse.warehouse.tables import LOAD_KEY_EXPR


def load_count_aggregates() -> list[Column]:
    """Return the aggregate expressions that populate ``LoadCounts``."""
    return [
        F.count("*").alias("rows_read"),
        F.expr(
            f"count_if({rules.all_rules_pass_expr(rules.INGEST_RULES)}) AS rows_loaded"
        ),
    ]


def build_staging_rows(trips: DataFrame) -> DataFrame:
    """Apply the ingest rules and add the staging columns. The input must already have a ``load_key`` column."""
    return rules.apply_ingest_rules(trips).selectExpr(
        "*", "1L AS copies", "NULL AS origins"
    )


def ingest_file(
    warehouse: Warehouse,
    path: str,
    dataset: str | None = None,
    *,
    replace: bool = False,
    layout: schemas.Schema = schemas.TRIP,
) -> LoadCounts:
    """Load one trip file into staging and log the run. Row counts are collected during the write.

    Rows are appended by default, so ingesting a file twice duplicates them. With ``replace``, they
    overwrite earlier ingests of the same ``dataset``, which defaults to the file name.
    """
    run = Run(dataset or posixpath.basename(path.rstrip("/")))
    with RunLog(warehouse).running([run]):
        observation = Observation()
        trips = read_trip_file(warehouse.spark, path, layout).observe(
            observation, *load_count_aggregates()
        )
        load_df = create_local_df(
            warehouse.spark, [(None, run.dataset, None)], schemas.DELIVERY
        )
        load_metadata = load_df.selectExpr("*", f"{LOAD_KEY_EXPR} AS load_key").first()
        staging_df = build_staging_rows(
            trips.withColumns(
                {name: F.lit(value) for name, value in load_metadata.asDict().items()}
            )
        )
        StagedLoads(warehouse).add(
            staging_df,
            lambda key: replace and key == load_metadata.load_key,
            load_metadata.load_key,
        )
        run.counts = LoadCounts(**observation.get)
    return run.counts
