"""Schemas of the input files.

A schema is an ordered mapping from column name to Spark SQL type. Timestamps are local
wall-clock times without a time zone, so results are independent of the session time zone.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

TRIP: Schema = {
    "hvfhs_license_num": "string",
    "dispatching_base_num": "string",
    "originating_base_num": "string",
    "request_datetime": "timestamp_ntz",
    "on_scene_datetime": "timestamp_ntz",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "trip_miles": "double",
    "trip_time": "bigint",
    "base_passenger_fare": "double",
    "tolls": "double",
    "bcf": "double",
    "sales_tax": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "tips": "double",
    "driver_pay": "double",
    "shared_request_flag": "string",
    "shared_match_flag": "string",
    "access_a_ride_flag": "string",
    "wav_request_flag": "string",
    "wav_match_flag": "string",
    "cbd_congestion_fee": "double",
}

# Trip files that predate the CBD congestion fee. Their column order differs, but columns are resolved by name.
LEGACY_TRIP: Schema = {
    name: dtype for name, dtype in TRIP.items() if name != "cbd_congestion_fee"
}

# Monetary columns in file order, and the subset charged to the rider.
AMOUNT_COLUMNS = tuple(
    name for name, dtype in TRIP.items() if dtype == "double" and name != "trip_miles"
)
RIDER_CHARGE_COLUMNS = tuple(name for name in AMOUNT_COLUMNS if name != "driver_pay")

FLAG_COLUMNS = tuple(name for name in TRIP if name.endswith("_flag"))

# Trip files have no primary key. Rows that match on these columns describe the same trip.
TRIP_NATURAL_KEY = (
    "hvfhs_license_num",
    "dispatching_base_num",
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
)

# A delivery is one arrival of a file. A redelivered file keeps its dataset name and gets a higher ID.
DELIVERY: Schema = {
    "delivery_id": "bigint",
    "dataset": "string",
    "delivered_at": "timestamp_ntz",
}
DELIVERED_TRIP: Schema = {**DELIVERY, **TRIP}

ZONE_LIST: Schema = {"locationid": "bigint", "borough": "string", "zone_name": "string"}

TEXT_LINES: Schema = {"line_no": "bigint", "line_text": "string"}

RUN_LOG: Schema = {
    "run_id": "bigint",
    "dataset": "string",
    "start_ts": "timestamp_ntz",
    "end_ts": "timestamp_ntz",
    "rows_read": "bigint",
    "rows_loaded": "bigint",
    "rejected_rows": "bigint",
    "status": "string",
    "error_message": "string",
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL column list for readers and CREATE TABLE."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
