"""Small input tables for the tests. All rows, including the corrupt ones, are synthetic."""

import math
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hailhouse import schemas

MONDAY = datetime(2026, 1, 5, 8)

ZONES = [
    (1, "Skyport", "Airport One"),
    (2, "North", "Harbour"),
    (3, "North", "Harbour"),
    (4, "South", "Old Town"),
    (5, "N/A", None),
    (6, " N/A", "Côte"),
    (7, "South", "Quiet Meadow"),
    (132, "", "NULL"),
]

ZONE_CSV_LINES = [
    '"Zone",LocationID,Borough,service_zone',
    "Airport One,1,Skyport,Airports",
    '"Harbour, East",2,North,Core',
    '"The ""Old"" Town","4",South,',
    "NA,005,,Outer",
    "Newfield,8,West,Outer",
    "Second Newfield,8,West,Outer",
    'Bro"ken,9,West,Outer',
    "Short,10,West",
    "Too Large,32768,West,Outer",
    "Signed,+11,West,Outer",
    "",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_trip(
    pickup: datetime = MONDAY, wait: float = 300, seconds: int = 600, **overrides
) -> dict:
    """Build a trip that passes every validation rule by default, then apply column ``overrides``."""
    return {
        "hvfhs_license_num": "HV0003",
        "dispatching_base_num": "B1",
        "originating_base_num": None,
        "request_datetime": pickup - timedelta(seconds=wait),
        "on_scene_datetime": pickup - timedelta(seconds=wait / 4),
        "pickup_datetime": pickup,
        "dropoff_datetime": pickup + timedelta(seconds=seconds),
        "pulocationid": 2,
        "dolocationid": 4,
        "trip_miles": 2.5,
        "trip_time": seconds,
        **dict.fromkeys(schemas.AMOUNT_COLUMNS, 0.0),
        "base_passenger_fare": 12.0,
        "driver_pay": 9.0,
        **dict.fromkeys(schemas.FLAG_COLUMNS, "N"),
        **overrides,
    }


def make_delivery_rows(
    delivery_id: int,
    dataset: str,
    rows: Iterable[dict],
    delivered_at: datetime = MONDAY + timedelta(1),
) -> list[dict]:
    return [
        {
            "delivery_id": delivery_id,
            "dataset": dataset,
            "delivered_at": delivered_at,
            **row,
        }
        for row in rows
    ]


def trips(spark: SparkSession, *rows: dict) -> DataFrame:
    return _to_dataframe(spark, rows, schemas.TRIP)


def make_deliveries_df(spark: SparkSession, *deliveries: list[dict]) -> DataFrame:
    return _to_dataframe(
        spark,
        [row for delivery in deliveries for row in delivery],
        schemas.DELIVERED_TRIP,
    )


def make_zone_lookup_df(spark: SparkSession) -> DataFrame:
    return _to_dataframe(
        spark, _rows_to_dicts(ZONES, schemas.ZONE_LIST), schemas.ZONE_LIST
    )


def make_text_lines_df(spark: SparkSession, lines: list[str]) -> DataFrame:
    return _to_dataframe(
        spark,
        _rows_to_dicts(enumerate(lines, 1), schemas.TEXT_LINES),
        schemas.TEXT_LINES,
    )


def write_parquet(
    path: Path, rows: Iterable[dict], schema: schemas.Schema = schemas.TRIP
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def write_input_tables(
    data_dir: Path, records=(), delivered=(), archive=(), runs=()
) -> str:
    """Write all six input tables, splitting the monthly trips across three part files."""
    for part in range(3):
        write_parquet(
            data_dir / "trip_records.parquet" / f"part-{part}.parquet", records[part::3]
        )
    write_parquet(
        data_dir / "trip_deliveries.parquet", delivered, schemas.DELIVERED_TRIP
    )
    write_parquet(
        data_dir / "trip_archive.parquet",
        archive,
        dict(reversed(schemas.LEGACY_TRIP.items())),
    )
    write_parquet(
        data_dir / "zone_lookup.parquet",
        _rows_to_dicts(ZONES, schemas.ZONE_LIST),
        schemas.ZONE_LIST,
    )
    lines = _rows_to_dicts(enumerate(ZONE_CSV_LINES, 5), schemas.TEXT_LINES)
    write_parquet(
        data_dir / "zone_file_lines.parquet", reversed(lines), schemas.TEXT_LINES
    )
    write_parquet(
        data_dir / "etl_run_log.parquet",
        _rows_to_dicts(runs, schemas.RUN_LOG),
        schemas.RUN_LOG,
    )
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)
    records = [*make_edge_case_trips(), *make_random_trips(rng, 900)]
    records += [make_trip(pulocationid=132)] * (len(records) // 2)
    trips_a = make_random_trips(rng, 80)
    trips_b = make_random_trips(rng, 80)
    day = timedelta(days=1)
    delivered = [
        *make_delivery_rows(3, "a.parquet", trips_a, MONDAY + day),
        *make_delivery_rows(
            4, "b/=ü.parquet", trips_b[:30], MONDAY + timedelta(hours=49)
        ),
        *make_delivery_rows(6, "a.parquet", trips_a, MONDAY + 3 * day),
        *make_delivery_rows(
            7,
            "b/=ü.parquet",
            [*trips_b[10:], {**trips_b[0], "tips": 7.0}],
            MONDAY + 4 * day,
        ),
        *make_delivery_rows(
            7,
            "A.parquet",
            [*make_edge_case_trips(), make_trip(hvfhs_license_num="HV0001")],
            MONDAY + 9 * day,
        ),
        *make_delivery_rows(
            8,
            "",
            [make_trip(MONDAY - 40 * day, hvfhs_license_num="AA")],
            MONDAY + 10 * day,
        ),
        *make_delivery_rows(9, "", [make_trip(trip_miles=-1.0)], MONDAY + 10 * day),
    ]
    runs = [
        (1, "a.parquet", MONDAY, MONDAY, 5, 4, 1, "SUCCESS", None),
        (2, "a.parquet", MONDAY + day, MONDAY + day, 5, 4, 0, "SUCCESS", None),
        (4, "a.parquet", MONDAY + 3 * day, None, None, None, None, "RUNNING", None),
        (5, "", MONDAY + 11 * day, MONDAY, 2, None, 1, "SUCCESS", None),
        (6, "", None, None, None, None, None, "FAILED", "first line\nsecond line"),
        (7, None, MONDAY, MONDAY, 1, 1, 0, "success", None),
        (1023, "A.parquet", MONDAY + 12 * day, None, None, None, None, None, None),
    ]
    archive = [*make_edge_case_trips(), *make_random_trips(rng, 100)]
    return {
        "records": records,
        "delivered": delivered,
        "archive": archive,
        "runs": runs,
    }


def make_random_trips(rng: random.Random, count: int) -> list[dict]:
    """Generate typical trips over four weeks, with values coarse enough to produce ties."""
    rows = []
    for _ in range(count):
        pickup = MONDAY + timedelta(
            days=rng.randrange(27), minutes=5 * rng.randrange(200)
        )
        miles = rng.randrange(1, 400) / 100
        row = make_trip(
            pickup,
            wait=rng.randrange(0, 900, 15),
            seconds=300 * rng.randrange(1, 9),
            hvfhs_license_num=rng.choice(["HV0003", "HV0003", "HV0005"]),
            originating_base_num=rng.choice([None, "B1", "B2", "B3"]),
            pulocationid=rng.choice([1, 2, 3, 4, 5, 6, 132]),
            dolocationid=rng.choice([1, 2, 3, 4, 5, 132]),
            trip_miles=miles,
            base_passenger_fare=round(3 + 2.5 * miles + rng.random(), 3),
            sales_tax=rng.choice([0.0, *[round(0.28 + 0.2 * miles, 2)] * 9]),
            tips=rng.choice([0.0, 0.0, 1.115, 2.0]),
        )
        rows.append(row | {flag: rng.choice("YNN") for flag in schemas.FLAG_COLUMNS})
    return rows


def make_edge_case_trips() -> list[dict]:
    """Build one trip per value at or just past a validation threshold, rounding tie or calendar boundary."""
    edge_case_values = {
        "hvfhs_license_num": [
            "",
            "hv0003",
            "HV0003 ",
            "HV0002",
            "￮",
            "\U0001f695",
            "L" * 11,
        ],
        "dispatching_base_num": ["", "b1", "é" * 10, "é" * 11],
        "pulocationid": [0, -1, 8, 70_000, 2**40],
        "dolocationid": [2, 8, 138, -32_769],
        "trip_miles": [
            math.nan,
            math.inf,
            -math.inf,
            -0.0,
            -0.001,
            0.0004,
            0.0005,
            1.0005,
            9_999_999.0,
            1e7,
        ],
        "trip_time": [-1, 0, 1, 90, 91, 9_999_999, 10_000_000, 2**32 - 1],
        "base_passenger_fare": [
            math.nan,
            math.inf,
            -2.675,
            0.0,
            1.0049999999999997,
            400.0,
            -9_999_999.0,
            1e8,
        ],
        "driver_pay": [math.nan, -math.inf, 0.0, 12.0, 12.01],
        "tips": [
            math.nan,
            math.inf,
            -0.0,
            0.1 + 0.2,
            0.005,
            99_999_999.994,
            99_999_999.995,
        ],
        "airport_fee": [math.nan, 2.5],
        "shared_request_flag": ["y", "Yes", " ", ""],
        "dropoff_datetime": [
            MONDAY,
            MONDAY - timedelta(microseconds=1),
            MONDAY + timedelta(days=3),
        ],
    }
    waits = [7200, 7200.000001, 600, 0, 0.3, -0.3, -0.299999, -90, -400 * 86400]
    pickups = [
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 3, 8, 3, 1),
        datetime(2026, 11, 1, 1, 58),
        datetime(2026, 1, 31, 23, 59, 59, 999_999),
        datetime(2026, 2, 1, 0, 9, 59, 999_999),
        datetime(2026, 1, 16, 17),
        datetime(2026, 1, 19, 6),
        datetime(2027, 1, 1, 5),
        datetime(1969, 12, 31, 23, 52),
    ]
    return [
        *(make_trip(**{column: None}) for column in schemas.TRIP),
        *(
            make_trip(**{column: value})
            for column, values in edge_case_values.items()
            for value in values
        ),
        *(make_trip(wait=wait) for wait in waits),
        *(make_trip(pickup) for pickup in pickups),
        *[dict.fromkeys(schemas.TRIP)] * 2,
    ]


def _rows_to_dicts(rows: Iterable[tuple], schema: schemas.Schema) -> list[dict]:
    return [dict(zip(schema, row, strict=True)) for row in rows]


def _to_arrow_table(rows: Iterable[dict], schema: schemas.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def _to_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: schemas.Schema
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schemas.to_ddl(schema))
