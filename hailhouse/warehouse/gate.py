"""Audit landed files before publishing, and quarantine those that are truncated or have too many invalid rows."""

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.schemas import DELIVERED_TRIP
from hailhouse.sources.scratch import materialize
from hailhouse.sources.table import TableSpec
from hailhouse.warehouse import rules
from hailhouse.warehouse.deliveries import DELIVERY_KEY, Delivery, DeliveryLoader
from hailhouse.warehouse.run_log import HELD, SUCCESS, LoadCounts
from hailhouse.warehouse.store import Warehouse
from hailhouse.warehouse.tables import BY_LOAD, TRIP_RAW, partition_by_page

PUBLISHED = "published"

TRIP_HELD = TableSpec("staging", "trip_held", DELIVERED_TRIP, partitioning=BY_LOAD)

DELIVERY_AUDITS = TableSpec(
    "staging",
    "delivery_audits",
    {
        "delivery_id": "bigint",
        "dataset": "string",
        "rows_read": "bigint",
        "rejected_rows": "bigint",
        "main_date": "date",
        "last_pickup": "timestamp_ntz",
        "verdict": "string",
    },
    key=tuple(DELIVERY_KEY),
    partitioning=partition_by_page("delivery_id"),
)


class AuditedDeliveryLoader(DeliveryLoader):
    """Stages deliveries that pass ``audit_deliveries`` and quarantines the others in full in ``TRIP_HELD``.

    Both outcomes are logged, and a delivery with a logged outcome is not reprocessed.
    """

    _FINISHED = (SUCCESS, HELD)

    def __init__(
        self,
        warehouse: Warehouse,
        delivered: DataFrame,
        completeness_cutoff: timedelta = timedelta(hours=20),
        max_reject_ratio: Fraction = Fraction(5, 100),
    ):
        super().__init__(warehouse, delivered)
        self._warehouse = warehouse
        self._limits = (completeness_cutoff, max_reject_ratio)

    def load(self, batch: Sequence[Delivery]) -> None:
        runs = {
            (delivery.delivery_id, delivery.dataset): delivery.new_run()
            for delivery in batch
        }
        with self._log.running(list(runs.values())):
            audits = materialize(audit_deliveries(self._rows(batch), *self._limits))
            for audit in audits.collect():
                run = runs[audit.delivery_id, audit.dataset]
                run.counts = LoadCounts(
                    audit.rows_read, audit.rows_read - audit.rejected_rows
                )
                run.held_for = None if audit.verdict == PUBLISHED else audit.verdict
            self._warehouse[DELIVERY_AUDITS].upsert(audits)
            if quarantined := [
                delivery for delivery, run in zip(batch, runs.values()) if run.held_for
            ]:
                self._warehouse[TRIP_HELD].replace_partitions(
                    self._rows(quarantined),
                    [delivery.load_key for delivery in quarantined],
                )
            if passed := [
                delivery for delivery in batch if delivery not in quarantined
            ]:
                self.write(passed)

    def status(self) -> DataFrame:
        """Return each delivery's audit result with its staged and quarantined row counts."""
        report = self._warehouse[DELIVERY_AUDITS].read()
        for spec, name in ((TRIP_RAW, "staged_rows"), (TRIP_HELD, "held_rows")):
            row_counts = (
                self._warehouse[spec]
                .read()
                .groupBy(DELIVERY_KEY)
                .agg(F.count("*").alias(name))
            )
            report = report.join(row_counts, DELIVERY_KEY, "left").fillna(0, name)
        return report


def audit_deliveries(
    delivered: DataFrame, completeness_cutoff: timedelta, max_reject_ratio: Fraction
) -> DataFrame:
    """Return each delivery's row counts and audit ``verdict``.

    The verdict is 'cut_short' if the date with the most valid rows has no pickup at or after the time of day
    ``completeness_cutoff``. Otherwise it is 'too_dirty' if the ingest reject ratio would exceed ``max_reject_ratio``.
    """
    pickups = delivered.withColumn(
        "valid",
        F.expr(
            f"if({rules.all_rules_pass_expr(rules.INGEST_RULES)}, pickup_datetime, NULL)"
        ),
    )
    daily_stats = pickups.groupBy(
        *DELIVERY_KEY, F.expr("CAST(valid AS DATE) AS main_date")
    ).agg(
        F.count("*").alias("rows"),
        F.count("valid").alias("valid_rows"),
        F.max("valid").alias("last_pickup"),
    )
    delivery_stats = daily_stats.groupBy(DELIVERY_KEY).agg(
        F.expr("sum(rows) AS rows_read"),
        F.expr("sum(rows - valid_rows) AS rejected_rows"),
        F.expr("min(struct(-valid_rows, main_date, last_pickup)) AS main"),
    )
    delivery_stats = delivery_stats.select(
        *DELIVERY_KEY,
        "rows_read",
        "rejected_rows",
        "main.main_date",
        "main.last_pickup",
    )
    is_truncated = F.col("last_pickup") < F.col("main_date").cast(
        "timestamp_ntz"
    ) + F.lit(completeness_cutoff)
    exceeds_reject_ratio = (
        F.col("rejected_rows") * max_reject_ratio.denominator
        > F.col("rows_read") * max_reject_ratio.numerator
    )
    verdict = (
        F.when(is_truncated, "cut_short")
        .when(exceeds_reject_ratio, "too_dirty")
        .otherwise(PUBLISHED)
    )
    return delivery_stats.withColumn("verdict", verdict)
