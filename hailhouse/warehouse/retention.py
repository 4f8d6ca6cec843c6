"""Data retention: archive expired trips from the fact table to cold storage."""

import logging
from datetime import date

from hailhouse.warehouse.store import Warehouse
from hailhouse.warehouse.tables import FACT_TRIP, FACT_TRIP_COLD

log = logging.getLogger(__name__)


def archive_expired_trips(warehouse: Warehouse, cutoff_date: date) -> int:
    """Move trips picked up before ``cutoff_date`` to the cold table and return the number of date partitions moved.

    Later partitions are not read, and the dimensions are unchanged. The cold table is written first, skipping
    existing IDs, so a failure before the fact partitions are dropped causes no data loss or duplicates.
    Rebuilding the star schema makes all trips live again; archiving them again overwrites their cold partitions.
    """
    fact_table = warehouse[FACT_TRIP]
    cold_table = warehouse[FACT_TRIP_COLD]
    expired_partitions = [
        date_id
        for date_id in fact_table.partitions()
        if int(date_id) < int(f"{cutoff_date:%Y%m%d}")
    ]
    if expired_partitions:
        expired_df = fact_table.read(expired_partitions)
        numbering_token = fact_table.notes()["numbering"]
        if cold_table.notes().get("numbering") == numbering_token:
            cold_table.append(
                expired_df.join(
                    cold_table.read(expired_partitions), "trip_id", "left_anti"
                )
            )
        else:
            cold_table.replace_partitions(
                expired_df, expired_partitions, {"numbering": numbering_token}
            )
        fact_table.drop_partitions(expired_partitions)
    log.info(
        "moved the trips of %d dates to %s",
        len(expired_partitions),
        FACT_TRIP_COLD.full_name,
    )
    return len(expired_partitions)
