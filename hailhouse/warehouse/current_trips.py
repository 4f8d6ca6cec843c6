"""Maintain one current row per trip by upserting corrected files as they arrive."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.operators.matching import split_by_match
from hailhouse.schemas import TRIP, TRIP_NATURAL_KEY
from hailhouse.sources.table import TableSpec
from hailhouse.warehouse import rules
from hailhouse.warehouse.store import Warehouse
from hailhouse.warehouse.tables import BY_PICKUP_DATE

log = logging.getLogger(__name__)

ACTIONS = ("kept", "inserted", "matched")

TRIP_CURRENT = TableSpec(
    "staging",
    "trip_current",
    {**TRIP, "delivery_id": "bigint", "action": "string"},
    key=TRIP_NATURAL_KEY,
    partitioning=BY_PICKUP_DATE,
    sort_by=("pickup_datetime",),
)

# Columns that rank versions of a trip, in priority order. All non-key trip columns are included,
# so tie-breaking is deterministic and the merge is idempotent.
_PRECEDENCE_COLUMNS = (
    "delivery_id",
    "tips",
    *(name for name in TRIP if name not in (*TRIP_NATURAL_KEY, "tips")),
)

# Spark uses sort-based aggregation here, which is fastest with a high-cardinality leading key.
_DEDUP_KEY = (
    "pickup_datetime",
    *(name for name in TRIP_NATURAL_KEY if name != "pickup_datetime"),
)


def merge_trips(warehouse: Warehouse, trips: DataFrame) -> dict[str, int]:
    """Upsert trips by natural key and return the table's row count per ``action``.

    Trips without a ``delivery_id`` come from the monthly file, and any delivery overrides them. The
    action is 'kept' for a trip found only in that file, 'inserted' for one found only in deliveries
    and 'matched' for one in both. Only the affected pickup date partitions are rewritten.
    """
    table = warehouse[TRIP_CURRENT]
    if "delivery_id" not in trips.columns:
        trips = trips.selectExpr("*", "CAST(NULL AS BIGINT) AS delivery_id")
    changes = rules.apply_ingest_rules(
        trips.selectExpr(
            *TRIP,
            "delivery_id",
            "if(delivery_id IS NULL, 'kept', 'inserted') AS action",
        )
    )

    if dates := table.partitions_of(changes):
        matched, unmatched = split_by_match(
            table.read(dates), BY_PICKUP_DATE.within(changes, dates), TRIP_NATURAL_KEY
        )
        table.replace_partitions(
            unmatched.unionByName(_deduplicate_by_precedence(matched.union(changes))),
            dates,
        )
    else:
        table.append(_deduplicate_by_precedence(changes))

    counts = dict.fromkeys(ACTIONS, 0) | dict(
        table.read().groupBy("action").count().collect()
    )
    log.info("current trips: %s", counts)
    return counts


def _deduplicate_by_precedence(versions: DataFrame) -> DataFrame:
    """Return the highest-precedence row per trip, marked 'matched' if its versions have different actions."""
    trips = versions.groupBy(*_DEDUP_KEY).agg(
        F.max(F.struct(*_PRECEDENCE_COLUMNS)).alias("winner"),
        F.expr("if(min(action) = max(action), min(action), 'matched') AS action"),
    )
    return trips.selectExpr(*TRIP_NATURAL_KEY, "winner.*", "action")
