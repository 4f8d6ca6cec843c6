"""Parser for the published zone list: a CSV file with a header and one record per line.

Spark's CSV reader silently repairs malformed quoting and doesn't expose source line numbers.
An incorrect zone name would propagate to every report, so this module parses lines strictly instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailhouse.operators.numbering import add_sequential_ids
from hailhouse.sources.filesystem import FileSystem
from hailhouse.sources.parquet import InputError

# Maps the required CSV header names to output column names.
HEADER_COLUMNS = {"LocationID": "locationid", "Zone": "zone_name", "Borough": "borough"}

MAX_LOCATION_ID = 32767

# A field is either quoted with inner quotes doubled, or contains no quotes or commas.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single text file into ``line_no`` and ``line_text`` columns."""
    if not FileSystem(spark, path).is_file(path):
        raise InputError(f"no zone file at {path}")
    lines_df = spark.read.text(path).selectExpr(
        "value AS line_text",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
    )
    return add_sequential_ids(lines_df, "line_no", ["block", "position"]).select(
        "line_no", "line_text"
    )


def parse_zone_lines(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse numbered lines and return the valid zones and the rejected lines with their ``reason``.

    The first line is the header. Valid lines are deduplicated by location ID, keeping the first.
    """
    parsed_df = lines_df.withColumn("fields", _parse_csv_fields(F.col("line_text")))
    header = parsed_df.orderBy("line_no").first()
    header_names = (header.fields or []) if header else []
    missing = [name for name in HEADER_COLUMNS if name not in header_names]
    if missing:
        raise InputError(f"the zone file's header lacks {', '.join(missing)}")

    records_df = parsed_df.where(F.col("line_no") > header.line_no).withColumns(
        {
            column: F.get("fields", header_names.index(name))
            for name, column in HEADER_COLUMNS.items()
        }
    )
    location_id = F.col("locationid").try_cast("bigint")
    is_valid_id = F.col("locationid").rlike(r"\A[0-9]+\z") & (
        location_id <= MAX_LOCATION_ID
    )
    reason = (
        F.when(F.col("fields").isNull(), "broken_quoting")
        .when(F.size("fields") != len(header_names), "wrong_field_count")
        .when(~F.coalesce(is_valid_id, F.lit(False)), "bad_location_id")
    )
    records_df = records_df.withColumns({"reason": reason, "locationid": location_id})

    zones_df = (
        records_df.where("reason IS NULL")
        .groupBy("locationid")
        .agg(F.min(F.struct("line_no", "borough", "zone_name")).alias("first"))
        .select("locationid", "first.*")
    )
    rejected_df = records_df.join(
        zones_df.select("line_no"), "line_no", "left_anti"
    ).selectExpr(
        "line_no", "line_text", "coalesce(reason, 'repeated_location_id') AS reason"
    )
    return zones_df.drop("line_no"), rejected_df


def _parse_csv_fields(line: Column) -> Column:
    """Parse a CSV line into an array of unquoted fields, or null if its quoting is malformed."""
    terminated = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated, F.lit(f"({_CSV_FIELD_PATTERN}),"), 1)
    unquoted = F.transform(
        fields,
        lambda field: F.replace(
            F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        ),
    )
    return F.when(terminated.rlike(rf"\A(?:(?:{_CSV_FIELD_PATTERN}),)++\z"), unquoted)
