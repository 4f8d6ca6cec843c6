"""Spark configuration: session defaults and the codegen limit that wide jobs need in any session."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# HotSpot never JIT-compiles methods over 8,000 bytes, but Spark generates up to 65,535 by default.
_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    _HUGE_METHOD_LIMIT_KEY: "8000",
    # Recording the Python call site of every Column costs more than planning a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The jobs themselves work with any session.

    Sizing is left to ``spark-submit``: set ``spark.sql.shuffle.partitions`` high and let
    adaptive execution coalesce, and point ``spark.checkpoint.dir`` at shared storage.
    """
    builder = SparkSession.builder.appName("hailhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it."""
    if spark.conf.get(key, None):
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap generated methods at the JIT size limit, unless the session already sets a limit.

    Rounding all trip measures in one stage exceeds that size and runs four times slower when interpreted.
    """
    return default_setting(
        spark, _HUGE_METHOD_LIMIT_KEY, SETTINGS[_HUGE_METHOD_LIMIT_KEY]
    )
