"""Sketch-based estimates match the exact values within their stated error bounds."""

import math

import pytest

from hailhouse.quality.queries import approx_distinct_trips
from hailhouse.reports.places import PERCENTILE_MEASURES
from hailhouse.reports.queries import approx_trip_percentiles
from hailhouse.schemas import TRIP_NATURAL_KEY
from tests.comparing import collect_rows, fetch_duckdb_rows

pytestmark = pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir", "city_dir"])


def test_distinct_counts_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts_sql = f"""
        SELECT dataset, count(*), count(DISTINCT ({", ".join(TRIP_NATURAL_KEY)})),
            count(DISTINCT (pulocationid, dolocationid)) FILTER (pulocationid + dolocationid IS NOT NULL)
        FROM trip_deliveries GROUP BY ROLLUP (dataset)"""
    exact_counts = {
        dataset: counts for dataset, *counts in fetch_duckdb_rows(data_dir, counts_sql)
    }
    estimates = collect_rows(approx_distinct_trips(spark, data_dir))
    assert len(estimates) == len(exact_counts)
    for dataset, row_count, *distinct_counts in estimates:
        assert row_count == exact_counts[dataset][0]
        assert distinct_counts == pytest.approx(
            exact_counts[dataset][1:], rel=0.05, abs=3
        )


def test_percentile_rank_error_is_within_half_a_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    values_by_group = {}
    for measure in PERCENTILE_MEASURES:
        values_sql = f"""
            SELECT pulocationid, list({measure} ORDER BY {measure}) FROM trip_records
            WHERE pulocationid IS NOT NULL AND {measure} >= 0 AND isfinite({measure})
            GROUP BY ROLLUP (pulocationid) HAVING count(*) > 0"""
        values_by_group |= {
            (measure, zone): sorted_values
            for zone, sorted_values in fetch_duckdb_rows(data_dir, values_sql)
        }

    estimates = collect_rows(approx_trip_percentiles(spark, data_dir))
    assert len(estimates) == len(values_by_group)
    for measure, zone, count, *percentiles in estimates:
        sorted_values = values_by_group[measure, zone]
        assert count == len(sorted_values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )
