"""Test zone CSV parsing and zone dimension maintenance."""

from datetime import date

import pytest

from hailhouse.sources import zone_csv
from hailhouse.sources.parquet import InputError
from hailhouse.warehouse import build, dimensions
from hailhouse.warehouse.tables import DIM_ZONE, ZONE_REJECTS
from hailhouse.warehouse.zone_history import ZONE_HISTORY, apply_zone_snapshot
from tests import samples
from tests.comparing import assert_same_rows


def test_valid_lines_are_loaded_and_invalid_lines_are_quarantined(warehouse, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text("\r\n".join(samples.ZONE_CSV_LINES) + "\r\n", encoding="utf-8-sig")
    build.load_zones(warehouse, str(path))
    expected_zones = [
        (1, None, "Airport One", "Skyport"),
        (2, None, "Harbour, East", "North"),
        (4, None, 'The "Old" Town', "South"),
        (5, None, "Unknown", "Unknown"),
        (8, None, "Newfield", "West"),
    ]
    expected_rejects = [
        (7, "repeated_location_id"),
        (8, "broken_quoting"),
        (9, "wrong_field_count"),
        (10, "bad_location_id"),
        (11, "bad_location_id"),
        (12, "wrong_field_count"),
    ]
    assert_same_rows(warehouse[DIM_ZONE].read(), expected_zones)
    assert_same_rows(
        warehouse[ZONE_REJECTS].read().select("line_no", "reason"), expected_rejects
    )


def test_ids_and_quotes_are_parsed_strictly(spark):
    # These malformed lines are synthetic test data.
    malformed_lines = [
        '1,"open,b',
        '2,"a"x,b',
        '3, "a",b',
        " 4,a,b",
        "٥,a,b",
        "6.0,a,b",
        f"{10**30},a,b",
        ",a,b",
        "7,a,b,",
    ]
    lines_df = samples.make_text_lines_df(
        spark, ["LocationID,Zone,Borough", *malformed_lines, f'"{32767:040}","""", b ']
    )
    zones_df, rejects_df = zone_csv.parse_zone_lines(lines_df)
    assert_same_rows(zones_df, [(32767, " b ", '"')])
    assert_same_rows(rejects_df.select("line_text"), zip(malformed_lines))


@pytest.mark.parametrize("lines", [[], ["LocationID,zone,Borough", "1,a,b"]])
def test_header_missing_required_column_raises_error(spark, lines):
    with pytest.raises(InputError, match="lacks.*Zone"):
        zone_csv.parse_zone_lines(samples.make_text_lines_df(spark, lines))


def test_merge_keeps_retired_zones_and_is_idempotent(spark, warehouse, dim_zone):
    lines_df = samples.make_text_lines_df(spark, samples.ZONE_CSV_LINES)
    dimensions.overwrite_dimension(warehouse, DIM_ZONE, dim_zone)
    dimensions.merge_zone_file(warehouse, lines_df)
    merged_df = warehouse[DIM_ZONE].read()
    rerun_actions_df = dimensions.merge_zone_file(warehouse, lines_df)

    assert_same_rows(
        merged_df.select("location_id"), zip([1, 2, 3, 4, 5, 6, 7, 8, 132])
    )
    assert_same_rows(
        rerun_actions_df.groupBy("action").count(), [("unchanged", 5), ("retired", 4)]
    )
    assert_same_rows(warehouse[DIM_ZONE].read(), merged_df)


def test_zone_history_handles_out_of_order_and_duplicate_snapshots(spark, warehouse):
    february = date(2026, 2, 1)
    march = date(2026, 3, 1)
    snapshots = {
        march: [(1, "Steady", "North"), (2, "Old", "North"), (3, "Away", "South")],
        None: [(1, "Steady", "North"), (2, "Old", "North"), (3, "Away", "South")],
        february: [(1, "Steady", "North"), (2, "New", "North")],
    }
    for effective_date in (*snapshots, None):
        zones_df = spark.createDataFrame(
            snapshots[effective_date],
            "location_id bigint, zone_name string, borough string",
        )
        apply_zone_snapshot(warehouse, zones_df, effective_date)
    expected = [
        (1, "Steady", None, None),
        (2, "Old", None, february),
        (2, "New", february, march),
        (2, "Old", march, None),
        (3, "Away", None, february),
        (3, "Away", march, None),
    ]
    assert_same_rows(warehouse[ZONE_HISTORY].read().drop("borough"), expected)
