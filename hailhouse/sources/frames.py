"""Helpers for creating small local DataFrames and casting to a declared schema."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hailhouse.schemas import Schema, to_ddl


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a local relation from tuples, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(to_ddl(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(arrow_table, struct)


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to the declared types."""
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )
