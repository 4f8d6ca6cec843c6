"""Test the zone graph reports against reference algorithms run on edges aggregated in DuckDB."""

from collections import Counter

import pytest

from hailhouse.crosscheck import prepend_layer_definitions
from hailhouse.reports import queries
from tests import brute_force
from tests.comparing import assert_same_rows, fetch_duckdb_rows

pytestmark = pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir", "city_dir"])


def test_zone_importance_matches_reference_page_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    zones = [
        zone
        for (zone,) in fetch_duckdb_rows(data_dir, "SELECT locationid FROM zone_lookup")
    ]
    route_counts_sql = (
        "SELECT pulocationid, dolocationid, count(*) FROM listed_trips GROUP BY ALL"
    )
    edges = fetch_duckdb_rows(data_dir, prepend_layer_definitions(route_counts_sql))
    trips_out, trips_in = Counter(), Counter()
    for source, target, trip_count in edges:
        trips_out[source] += trip_count
        trips_in[target] += trip_count
    scores = brute_force.page_rank(zones, edges)
    expected = [(zone, trips_out[zone], trips_in[zone], scores[zone]) for zone in zones]
    assert_same_rows(queries.zone_importance(spark, data_dir), expected)


def test_travel_times_match_reference_shortest_paths(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    median_times_sql = """
        SELECT pulocationid, dolocationid, list(trip_time ORDER BY trip_time)[(count(*) + 1) // 2] FROM listed_trips
        WHERE pulocationid != dolocationid AND trip_time BETWEEN 1 AND 9999999 GROUP BY 1, 2 HAVING count(*) >= 3"""
    edges = fetch_duckdb_rows(data_dir, prepend_layer_definitions(median_times_sql))
    direct_seconds = {(source, target): seconds for source, target, seconds in edges}
    expected = [
        (*path, direct_seconds.get(path[:2]))
        for path in brute_force.shortest_paths(edges)
    ]
    assert_same_rows(queries.zone_travel_times(spark, data_dir), expected)
