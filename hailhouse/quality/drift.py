"""Distribution drift in trip measures between two files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailhouse.functions.values import is_finite
from hailhouse.operators.quantiles import (
    discrete_quantile,
    value_counts,
    with_positions,
)
from hailhouse.sources.frames import create_local_df

MEASURES = ("trip_miles", "trip_time", "base_passenger_fare", "driver_pay")


def compute_psi(
    baseline_df: DataFrame,
    current_df: DataFrame,
    measures: Sequence[str] = MEASURES,
    num_bins: int = 10,
) -> DataFrame:
    """Compute each measure's population stability index (``psi``) using equal-frequency bins from the baseline.

    By convention, below 0.1 is stable and above 0.25 is significant drift. Add-one smoothing
    prevents an empty bin from making the index infinite.
    """
    edges = _compute_bin_edges(baseline_df, measures, num_bins)
    combined_df = baseline_df.selectExpr(*measures, "false AS is_new").union(
        current_df.selectExpr(*measures, "true")
    )
    bins_sql = ", ".join(
        _bin_index_expr(name, edges.get(index, []))
        for index, name in enumerate(measures)
    )
    binned_df = combined_df.selectExpr(
        f"posexplode(array({bins_sql}))",
        "CAST(NOT is_new AS INT)",
        "CAST(is_new AS INT)",
    )
    empty_bins_df = create_local_df(
        baseline_df.sparkSession,
        [
            (measure_index, bin_index, 0, 0)
            for measure_index in range(len(measures))
            for bin_index in range(num_bins)
        ],
        {"measure": "int", "bin": "int", "old": "int", "new": "int"},
    )
    histogram = (
        empty_bins_df.union(binned_df)
        .where("bin IS NOT NULL")
        .groupBy("measure", "bin")
    )
    histogram = histogram.agg(F.sum("old").alias("old"), F.sum("new").alias("new"))

    window = Window.partitionBy("measure")
    shares = {
        f"{name}_share": (F.col(name) + 1) / (F.sum(name).over(window) + num_bins)
        for name in ("old", "new")
    }
    psi_df = (
        histogram.withColumns(shares)
        .groupBy("measure")
        .agg(
            F.sum("old").alias("old_count"),
            F.sum("new").alias("new_count"),
            F.expr("sum((new_share - old_share) * ln(new_share / old_share)) AS psi"),
        )
    )
    return psi_df.withColumns(
        {
            "measure": F.get(F.lit(list(measures)), "measure"),
            "psi": F.expr("if(old_count > 0 AND new_count > 0, psi, NULL)"),
        }
    )


def _compute_bin_edges(
    df: DataFrame, measures: Sequence[str], num_bins: int
) -> dict[int, list[float]]:
    """Return exact quantile bin edges keyed by measure index. Collects one row per measure."""
    values_df = df.selectExpr(
        f"posexplode(CAST(array({', '.join(measures)}) AS ARRAY<DOUBLE>)) AS (measure, value)"
    )
    counts_df = value_counts(values_df.where(is_finite("value")), ["measure"], "value")
    edges = F.array(
        *(discrete_quantile(index / num_bins) for index in range(1, num_bins))
    )
    return dict(
        with_positions(counts_df, ["measure"]).groupBy("measure").agg(edges).collect()
    )


def _bin_index_expr(value_expr: str, edges: Sequence[float]) -> str:
    """Build SQL for the bin index: the number of edges strictly below the value, or null if it is not finite."""
    index_expr = " + ".join(
        ["0", *(f"CAST({value_expr} > {edge!r}D AS INT)" for edge in edges)]
    )
    return f"if({is_finite(value_expr)}, {index_expr}, NULL)"
