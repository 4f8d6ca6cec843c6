"""Assign consecutive row numbers without an unpartitioned window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailhouse.sources.frames import create_local_df
from hailhouse.sources.scratch import checkpoint


def number_rows(
    df: DataFrame, id_column: str, first: int = 1
) -> tuple[DataFrame, range]:
    """Add consecutive IDs from ``first`` in arbitrary order, and return the DataFrame and the ID range.

    The first pass counts the rows in each partition. The second offsets each partition's IDs by the
    row count of the preceding partitions, which avoids a shuffle. Both passes must see the same partitions:
    pass a checkpointed DataFrame, or validate the written result with ``constraints.enforce_ids``.
    """
    indexed_df = df.selectExpr(
        "*",
        "spark_partition_id() AS _task",
        "monotonically_increasing_id() AS _position",
    )

    # One row per partition, so the partition count bounds both the collect and the broadcast.
    partition_stats = sorted(
        indexed_df.groupBy("_task").agg(F.min("_position"), F.count("*")).collect()
    )
    start_ids = list(
        accumulate((row_count for _, _, row_count in partition_stats), initial=first)
    )
    offsets_df = create_local_df(
        df.sparkSession,
        [
            (partition, start_id - min_pos)
            for (partition, min_pos, _), start_id in zip(partition_stats, start_ids)
        ],
        {"_task": "int", "_shift": "bigint"},
    )
    numbered_df = indexed_df.join(F.broadcast(offsets_df), "_task").selectExpr(
        f"_position + _shift AS {id_column}", *df.columns
    )
    return numbered_df, range(first, start_ids[-1])


def add_sequential_ids(
    df: DataFrame,
    id_column: str,
    order_by: Sequence[Column | str],
    first: int = 1,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``id_column`` with consecutive IDs starting at ``first``, ordered by ``order_by``.

    Rows are sorted into ``tasks`` range partitions of roughly equal size. By default, Spark chooses the
    partition count from the data size. The partitions are checkpointed so that a task retried after
    executor loss cannot assign different IDs.
    """
    # Salt with the source partition ID so that skewed sort keys can span adjacent partitions.
    salted_df = df.withColumn("_source", F.spark_partition_id())
    range_keys = [*order_by, "_source"]
    partitioned_df = (
        salted_df.repartitionByRange(tasks, *range_keys)
        if tasks
        else salted_df.repartitionByRange(*range_keys)
    )
    numbered_df, _ = number_rows(
        checkpoint(partitioned_df.drop("_source").sortWithinPartitions(*order_by)),
        id_column,
        first,
    )
    return numbered_df


def count_ids_by_block(
    df: DataFrame, id_column: str, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Compute ``row_count`` and ``distinct_ids`` per key and block of 64 consecutive integer IDs.

    Summing over blocks gives an exact distinct count. Each block is one bitmask, so sequential IDs
    shuffle 1/64 of the rows that ``count(DISTINCT)`` would. ``extra_aggs`` adds named aggregates.
    """
    return df.groupBy(*keys, F.shiftright(id_column, 6).alias("block")).agg(
        F.count("*").alias("row_count"),
        F.expr(
            f"coalesce(bit_count(bit_or(shiftleft(1L, {id_column} & 63))), 0) AS distinct_ids"
        ),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
