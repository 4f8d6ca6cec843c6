"""Multivariate anomaly detection on trip distance, duration, wait time, fare and driver pay.

The five log-transformed measures are modelled as a multivariate Gaussian. A trip's score is its
Mahalanobis distance from the mean, so a twenty-mile trip at a two-mile fare is flagged even though
each value is typical on its own. The model is refitted without the outliers of the initial fit,
so that they can't mask themselves by inflating the covariance.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.functions.clock import seconds_between
from hailhouse.functions.shapes import double_array
from hailhouse.schemas import TRIP_NATURAL_KEY

MEASURES = (
    "trip_miles",
    "trip_time",
    "wait_seconds",
    "base_passenger_fare",
    "driver_pay",
)

# The 99.9th percentile of the Mahalanobis distance for a five-dimensional Gaussian.
ANOMALY_THRESHOLD = 4.53

# Log values are clipped to this magnitude, so infinity is handled like any other extreme value.
_LOG_LIMIT = 30.0

# Added to each variance to keep the covariance invertible when a measure is constant.
_VARIANCE_FLOOR = 1e-4

# The ``present`` column is a bitmask of a trip's non-missing measures.
_ALL_PRESENT_MASK = 2 ** len(MEASURES) - 1


@dataclass(frozen=True)
class GaussianModel:
    """The mean and covariance of the log-transformed measures of typical trips."""

    mean: np.ndarray
    covariance: np.ndarray

    def precisions(self) -> np.ndarray:
        """Return the precision matrix for each bitmask of present measures, with zeros for missing measures."""
        precisions = np.zeros((_ALL_PRESENT_MASK + 1, *self.covariance.shape))
        for mask in range(1, _ALL_PRESENT_MASK + 1):
            present = [axis for axis in range(len(MEASURES)) if mask >> axis & 1]
            block = np.ix_(present, present)
            precisions[mask][block] = np.linalg.inv(self.covariance[block])
        return precisions


def anomaly_scores(trips: DataFrame) -> DataFrame:
    """Return each trip with its ``anomaly_score``, ``is_unusual`` flag and most anomalous measure (``odd_measure``).

    Missing measures are excluded from the distance, and ``measures_used`` counts the rest. A trip with
    no measures scores 0.
    """
    features = _with_log_measures(trips)
    initial_model = _fit_gaussian(features, chosen="true")
    model = _fit_gaussian(
        _with_score(features, initial_model),
        chosen=f"anomaly_score <= {ANOMALY_THRESHOLD}",
    )
    return _with_most_anomalous_measure(_with_score(features, model), model).selectExpr(
        *TRIP_NATURAL_KEY,
        *MEASURES,
        "bit_count(present) AS measures_used",
        "anomaly_score",
        f"anomaly_score > {ANOMALY_THRESHOLD} AS is_unusual",
        "odd_measure",
    )


def _with_log_measures(trips: DataFrame) -> DataFrame:
    """Add each measure's signed logarithm and the ``present`` bitmask."""
    trips_with_wait = trips.selectExpr(
        "*", f"{seconds_between('request_datetime', 'pickup_datetime')} AS wait_seconds"
    )
    log_exprs = (
        f"nanvl(signum({name}) * least(log1p(abs(double({name}))), {_LOG_LIMIT}D), NULL) AS log_{name}"
        for name in MEASURES
    )
    mask_expr = " + ".join(
        f"if(log_{name} IS NULL, 0, {1 << axis})" for axis, name in enumerate(MEASURES)
    )
    return trips_with_wait.selectExpr("*", *log_exprs).selectExpr(
        "*", f"{mask_expr} AS present"
    )


def _fit_gaussian(features: DataFrame, chosen: str) -> GaussianModel:
    """Fit a Gaussian to the trips that match the SQL predicate ``chosen`` and have no missing measures.

    A single pass aggregates all pairwise products of the log measures into one row. Including a constant 1
    as a factor also yields the per-measure sums and the row count.
    """
    flagged = features.selectExpr(
        "*", f"present = {_ALL_PRESENT_MASK} AND {chosen} AS counts"
    )
    factors = [*(f"log_{name}" for name in MEASURES), "1D"]
    upper = np.triu_indices(len(factors))
    sums = flagged.selectExpr(
        *(f"sum(if(counts, {factors[a]} * {factors[b]}, 0D))" for a, b in zip(*upper))
    ).first()

    count = sums[-1]
    if not count:
        return GaussianModel(np.zeros(len(MEASURES)), np.eye(len(MEASURES)))
    moments = np.zeros((len(factors), len(factors)))
    moments[upper] = moments.T[upper] = np.array(sums) / count
    mean = moments[-1, :-1]
    return GaussianModel(
        mean,
        moments[:-1, :-1]
        - np.outer(mean, mean)
        + _VARIANCE_FLOOR * np.eye(len(MEASURES)),
    )


def _with_score(features: DataFrame, model: GaussianModel) -> DataFrame:
    """Add the Mahalanobis distance as ``anomaly_score``.

    Also adds the mean-centered logs (``offset_*``) and their product with the precision matrix (``pull_*``).
    """
    precisions = model.precisions()

    def build_dot_product(row: int) -> str:
        weights = (
            _lookup_by_mask(precisions[:, row, column])
            for column in range(len(MEASURES))
        )
        return " + ".join(
            f"{weight} * offset_{name}" for weight, name in zip(weights, MEASURES)
        )

    offsets = {
        f"offset_{name}": F.coalesce(F.col(f"log_{name}") - mean, F.lit(0.0))
        for name, mean in zip(MEASURES, model.mean.tolist())
    }
    squared_distance = " + ".join(f"offset_{name} * pull_{name}" for name in MEASURES)
    return (
        features.withColumns(offsets)
        .withColumns(
            {
                f"pull_{name}": F.expr(build_dot_product(row))
                for row, name in enumerate(MEASURES)
            }
        )
        .withColumn("anomaly_score", F.expr(f"sqrt(abs({squared_distance}))"))
    )


def _with_most_anomalous_measure(scored: DataFrame, model: GaussianModel) -> DataFrame:
    """Add ``odd_measure``, the measure with the largest absolute z-score conditional on the other measures."""
    inverse_stddevs = np.sqrt(model.precisions().diagonal(axis1=1, axis2=2))
    stddevs = np.divide(
        1,
        inverse_stddevs,
        out=np.zeros_like(inverse_stddevs),
        where=inverse_stddevs > 0,
    )
    z_scores = {
        f"misfit_{name}": F.expr(
            f"abs(pull_{name}) * {_lookup_by_mask(stddevs[:, axis])}"
        )
        for axis, name in enumerate(MEASURES)
    }
    when_clauses = " ".join(f"WHEN misfit_{name} THEN '{name}'" for name in MEASURES)
    return (
        scored.withColumns(z_scores)
        .withColumn("worst", F.greatest(*z_scores))
        .withColumn(
            "odd_measure", F.expr(f"CASE worst WHEN 0 THEN NULL {when_clauses} END")
        )
    )


def _lookup_by_mask(values: np.ndarray) -> str:
    return f"{double_array(values)}[present]"
