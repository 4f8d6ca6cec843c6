"""Parquet readers with explicit schemas."""

import posixpath
import re
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hailhouse import schemas
from hailhouse.schemas import Schema, to_ddl
from hailhouse.sources.filesystem import FileSystem

# Narrower types that widen losslessly to the declared type on read.
_TYPE_WIDENING = {
    "tinyint": "bigint",
    "smallint": "bigint",
    "int": "bigint",
    "float": "double",
}

# Larger backlogs are split into several micro-batches, which limits the work lost if a stream is interrupted.
_BATCH_BYTES = 2**40

_MAX_CONCURRENT_FOOTER_READS = 32


class InputError(ValueError):
    """Raised when an input is missing or doesn't match the expected schema."""


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, inferring its schema."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise InputError(f"no Parquet data at {path}") from error
        raise


def read_with_schema(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the schema's columns, matching by name regardless of case or order."""
    return spark.read.schema(to_ddl(schema)).parquet(path)


def read_validated(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Validate every file's schema, then call ``read_with_schema``. Validation reads only the Parquet footers.

    Without validation, Spark would fill a missing column with nulls and report a type mismatch
    only from inside a task.
    """
    inferred_df = read_with_inferred_schema(spark, path)
    files = sorted(map(unquote, inferred_df.inputFiles()))

    def validate_file_schema(file: str) -> None:
        file_df = (
            inferred_df
            if len(files) == 1
            else spark.read.parquet(re.sub(r"[][{}*?\\]", r"\\\g<0>", file))
        )
        actual_types = {
            name.lower(): dtype
            for name, dtype in inferred_df.dtypes
            if f"/{name}=" in file
        }
        actual_types |= {name.lower(): dtype for name, dtype in file_df.dtypes}
        errors = [
            f"column {name} is missing" for name in schema if name not in actual_types
        ]
        errors += [
            f"column {name} is {actual_types[name]}, expected {dtype}"
            for name, dtype in schema.items()
            if name in actual_types
            and dtype
            not in (actual_types[name], _TYPE_WIDENING.get(actual_types[name]))
        ]
        if errors:
            raise InputError(f"{file}: {'; '.join(errors)}")

    with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
        list(pool.map(validate_file_schema, files))
    return read_with_schema(spark, path, schema)


def read_trip_file(
    spark: SparkSession, path: str, schema: Schema = schemas.TRIP
) -> DataFrame:
    """Read a validated trip file into the current 25 columns, using nulls for those an older schema lacks."""
    columns = (
        name if name in schema else f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in schemas.TRIP.items()
    )
    return read_validated(spark, path, schema).selectExpr(*columns)


def read_stream_with_schema(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet landing directory, or a single file, as a stream."""
    batch_size = (
        ("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else ("maxBytesPerTrigger", _BATCH_BYTES)
    )
    reader = spark.readStream.schema(to_ddl(schema)).option(*batch_size)
    if FileSystem(spark, path).is_file(path):
        # The file source accepts only directories and globs, so use a glob that matches just this file.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{file_name}}}")
    return reader.parquet(path)


def with_delivery_metadata(trips_df: DataFrame) -> DataFrame:
    """Add delivery columns to trips read directly from files, based on file name and modification time.

    An overwritten file therefore becomes a later delivery of the same dataset. A stream, however,
    reads each file name only once.
    """
    return trips_df.selectExpr(
        "unix_millis(_metadata.file_modification_time) AS delivery_id",
        "_metadata.file_name AS dataset",
        "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS delivered_at",
        "*",
    )
